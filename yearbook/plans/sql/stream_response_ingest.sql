-- uses: records
SELECT country_code, indicator_code, year, indicator_name, value, response_id
FROM records
WHERE value IS NOT NULL AND year BETWEEN 2000 AND 2024
QUALIFY row_number() OVER (PARTITION BY country_code, indicator_code, year ORDER BY response_id, record_no) = 1
