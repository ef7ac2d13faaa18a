-- uses: records
SELECT seq AS source_id, 0 AS record_no, * FROM observations
UNION ALL
SELECT
    response_id, record_no,
    (SELECT coalesce(max(seq), 0) FROM observations) + row_number() OVER (ORDER BY response_id, record_no),
    country_code, country_name, indicator_code, indicator_name, year, value, requested_at
FROM records JOIN (SELECT DISTINCT response_id, requested_at FROM api_responses) USING (response_id)
