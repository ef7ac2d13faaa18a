SELECT seq, broken_rule, country_code, indicator_code, year
FROM (
    SELECT *, unnest([
        CASE WHEN country_code NOT IN (SELECT country_code FROM countries) THEN 'unknown_country' END,
        CASE WHEN indicator_code NOT IN (SELECT indicator_code FROM indicators) THEN 'unknown_indicator' END,
        CASE WHEN year NOT BETWEEN 2000 AND 2024 THEN 'year_out_of_range' END,
        CASE WHEN length(country_code) > 10 OR length(country_name) > 100 THEN 'too_long' END,
        CASE WHEN NOT isnan(value) AND (
            isinf(value)
            OR (indicator_name IN ('gdp_usd', 'gdp_per_capita', 'population', 'life_expectancy') AND value <= 0)
            OR (indicator_name IN ('unemployment_pct', 'literacy_rate', 'internet_users_pct') AND value NOT BETWEEN 0
                AND 100)
        ) THEN 'impossible_value' END
    ]) AS broken_rule
    FROM observations
)
WHERE broken_rule IS NOT NULL
