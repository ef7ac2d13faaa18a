-- uses: export_fields
WITH claims AS (
    SELECT *, len(fields) = 16 AND regexp_full_match(fields[2], '[0-9]{4}') AND regexp_full_match(fields[4], '-?[0-9]+')
        AS usable
    FROM export_fields
), held AS (
    SELECT DISTINCT country_code, country_name, year,
        CASE WHEN isfinite(gdp_per_capita) THEN gdp_per_capita ELSE 0 END AS income
    FROM stored_panel
), verdicts AS (
    SELECT file_name, CASE
        WHEN NOT usable THEN 'unusable'
        WHEN count(income) = 0 THEN 'unmatched'
        WHEN count(income) > 1 THEN 'ambiguous'
        WHEN max(abs(try_cast(fields[4] AS DOUBLE) - income)) > 0.5 THEN 'drifted'
        ELSE 'agreeing'
    END AS verdict
    FROM claims LEFT JOIN held ON country_name = fields[1] AND year = try_cast(fields[2] AS INTEGER)
    GROUP BY file_name, line_no, usable
)
SELECT
    file_name, count(*) FILTER (verdict = 'unusable') AS unusable, count(*) FILTER (verdict = 'unmatched') AS unmatched,
    count(*) FILTER (verdict = 'ambiguous') AS ambiguous, count(*) FILTER (verdict = 'drifted') AS drifted,
    count(*) FILTER (verdict = 'agreeing') AS agreeing
FROM verdicts
GROUP BY file_name
