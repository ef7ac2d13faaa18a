WITH cells AS (
    SELECT
        country_code, indicator_name, year, count(DISTINCT fetched_at) AS fetches,
        first(value ORDER BY fetched_at, seq) AS opening, last(value ORDER BY fetched_at, seq) AS closing
    FROM observations WHERE isfinite(value) GROUP BY ALL
)
SELECT
    indicator_name, year, count(*) AS cells, count(*) FILTER (fetches > 1) AS refetched,
    count(*) FILTER (closing > opening) AS raised, count(*) FILTER (closing < opening) AS lowered,
    median(size) AS median_revision_pct, max(size) AS max_revision_pct
FROM (
    SELECT *, CASE WHEN closing <> opening AND opening <> 0 THEN 100 * abs(closing - opening) / abs(opening) END AS size
    FROM cells
)
GROUP BY ALL
