-- uses: figures
WITH growth AS (
    SELECT country_code, bloc, year, value FROM figures JOIN countries USING (country_code)
    WHERE indicator_name = 'gdp_growth_pct' AND bloc IS NOT NULL
), compared AS (
    SELECT *, round(avg(value) OVER (
        PARTITION BY bloc, year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ), 9) AS peers
    FROM growth
)
SELECT
    country_code, bloc, count(*) AS points,
    CASE WHEN count(*) >= 5 AND count(DISTINCT value) > 1 AND count(DISTINCT peers) > 1 THEN corr(value, peers) END
        AS correlation,
    CASE WHEN correlation IS NOT NULL THEN regr_slope(value, peers) END AS sensitivity
FROM compared
WHERE peers IS NOT NULL
GROUP BY country_code, bloc
