-- uses: page_rows
SELECT
    row_level, entity, year, bloc, count(*) AS countries, sum(population) AS population,
    sum(life_expectancy * population) / nullif(sum(population) FILTER (life_expectancy IS NOT NULL), 0)
        AS life_expectancy,
    sum(internet_users_pct * population) / nullif(sum(population) FILTER (internet_users_pct IS NOT NULL), 0)
        AS internet_users_pct,
    sum(unemployment_pct * population) / nullif(sum(population) FILTER (unemployment_pct IS NOT NULL), 0)
        AS unemployment_pct
FROM page_rows
GROUP BY row_level, entity, year, bloc
