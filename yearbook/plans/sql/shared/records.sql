-- uses: calls
SELECT
    response_id, record_no::INTEGER AS record_no, country_code, country_name, indicator_code, indicator_name,
    json_extract_string(item, '$.date')::INTEGER AS year,
    json_extract_string(item, '$.value')::DOUBLE AS value
FROM (SELECT * EXCLUDE (items), unnest(items) AS item, generate_subscripts(items, 1) AS record_no FROM calls)
JOIN countries USING (country_code)
JOIN indicators USING (indicator_code)
