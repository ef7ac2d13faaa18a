-- uses: calls
SELECT
    response_id, CASE reason WHEN 'ok' THEN 'ok' WHEN 'empty' THEN 'no_data' ELSE 'failed' END AS response_class,
    reason, len(items)::INTEGER AS records
FROM calls
