-- uses: export_fields
WITH judged AS (
    SELECT *, CASE
        WHEN text = '' THEN 'blank'
        WHEN len(fields) <> 16 THEN 'bad_shape'
        WHEN NOT regexp_full_match(fields[2], '[0-9]{4}') THEN 'bad_year'
        WHEN len(list_filter(fields[3:], lambda field: regexp_full_match(field, '|NULL|-?[0-9]+(\.[0-9]+)?'))) < 14
            THEN 'bad_value'
        ELSE 'ok'
    END AS line_status
    FROM export_fields
)
SELECT
    file_name, line_no, line_status, good[1] AS country_name, good[2]::INTEGER AS year,
    try_cast(good[3] AS DOUBLE) AS gdp_trillion,
    try_cast(good[4] AS DOUBLE) AS gdp_per_capita,
    try_cast(good[5] AS DOUBLE) AS gdp_growth_pct,
    try_cast(good[6] AS DOUBLE) AS population_billion,
    try_cast(good[7] AS DOUBLE) AS life_expectancy,
    try_cast(good[8] AS DOUBLE) AS inflation_pct,
    try_cast(good[9] AS DOUBLE) AS unemployment_pct,
    try_cast(good[10] AS DOUBLE) AS exports_billion,
    try_cast(good[11] AS DOUBLE) AS imports_billion,
    try_cast(good[12] AS DOUBLE) AS trade_pct_gdp,
    try_cast(good[13] AS DOUBLE) AS fdi_billion,
    try_cast(good[14] AS DOUBLE) AS debt_pct_gdp,
    try_cast(good[15] AS DOUBLE) AS internet_users_pct,
    try_cast(good[16] AS DOUBLE) AS health_expenditure_pct_gdp
FROM (SELECT *, CASE WHEN line_status = 'ok' THEN fields END AS good FROM judged)
