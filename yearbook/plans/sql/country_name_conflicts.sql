SELECT
    country_code, c.country_name AS catalog_name, o.country_name AS received_name, count(*) AS records,
    min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM observations o JOIN countries c USING (country_code)
WHERE o.country_name <> c.country_name
GROUP BY ALL
