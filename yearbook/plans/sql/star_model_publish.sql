-- uses: stored_cells
WITH country_keys AS (
    SELECT country_code, row_number() OVER (ORDER BY country_code) AS country_key FROM stored_panel
    GROUP BY country_code
), indicator_keys AS (
    SELECT *, row_number() OVER (ORDER BY ordinal, indicator_code) AS indicator_key FROM indicators
)
SELECT country_code, indicator_code, year, country_key, indicator_key, bloc, topic, value
FROM stored_cells JOIN country_keys USING (country_code) JOIN indicator_keys USING (indicator_name)
