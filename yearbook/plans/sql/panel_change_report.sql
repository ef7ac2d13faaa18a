-- uses: stored_cells, newest_figures
SELECT
    country_code, indicator_name, year, held.value AS old_value, fresh.value AS new_value,
    CASE WHEN held.value IS NULL THEN 'added' WHEN fresh.value IS NULL THEN 'removed' ELSE 'changed' END AS change_type
FROM stored_cells held
FULL JOIN (SELECT * FROM newest_figures WHERE value <> 0) fresh USING (country_code, indicator_name, year)
WHERE held.value IS DISTINCT FROM fresh.value
