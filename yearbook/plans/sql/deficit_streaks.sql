-- uses: figures
WITH observed AS (
    SELECT country_code, year, bought.value > sold.value AS deficit
    FROM figures sold JOIN figures bought USING (country_code, year)
    WHERE sold.indicator_name = 'exports_usd' AND bought.indicator_name = 'imports_usd'
), longest AS (
    SELECT country_code, count(*) AS run_years, min(year) AS run_start
    FROM (SELECT *, year - row_number() OVER (PARTITION BY country_code ORDER BY year) AS run FROM observed
        WHERE deficit)
    GROUP BY country_code, run
    QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY count(*) DESC, min(year)) = 1
)
SELECT
    country_code, count(*) AS observed_years, count(*) FILTER (deficit) AS deficit_years,
    coalesce(run_years, 0) AS longest_run, run_start, bool_and(deficit) AS always_deficit
FROM observed LEFT JOIN longest USING (country_code)
GROUP BY country_code, run_years, run_start
