-- Each distinct response with its verdict, its announced page count and, if it is ok, its records.
WITH documents AS (
    SELECT DISTINCT response_id, country_code, indicator_code, page, http_status,
        CASE WHEN json_valid(body) THEN body END AS document
    FROM api_responses
), lists AS (
    SELECT *, json_type(document, '$[1]') AS list_type, json_extract(document, '$[1][*]') AS items FROM documents
), judged AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN json_type(document) IS DISTINCT FROM 'ARRAY' THEN 'bad_body'
        WHEN list_type IS NULL OR list_type = 'NULL' OR (list_type = 'ARRAY' AND len(items) = 0) THEN 'empty'
        WHEN list_type = 'ARRAY' AND len(items) = len(list_filter(items, lambda item:
            regexp_full_match(json_extract_string(item, '$.date'), '[0-9]{4}')
            AND json_type(item, '$.value') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        )) THEN 'ok'
        ELSE 'bad_records'
    END AS reason
    FROM lists
)
SELECT
    response_id, country_code, indicator_code, page, http_status, reason,
    reason IN ('ok', 'empty') AS settled,
    CASE WHEN json_type(document, '$[0].pages') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(json_extract_string(document, '$[0].pages') AS INTEGER)
    END AS announced_pages,
    CASE WHEN reason = 'ok' THEN items ELSE [] END AS items
FROM judged
