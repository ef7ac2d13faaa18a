-- uses: page_rows
SELECT
    row_level, entity, year, bloc, count(*) AS countries, sum(exports_usd) AS exports_usd,
    sum(imports_usd) AS imports_usd,
    sum(exports_usd - imports_usd) AS balance_usd,
    100 * sum(exports_usd + imports_usd) FILTER (gdp_usd IS NOT NULL)
        / nullif(sum(gdp_usd) FILTER (exports_usd + imports_usd IS NOT NULL), 0) AS openness_pct
FROM page_rows
GROUP BY row_level, entity, year, bloc
