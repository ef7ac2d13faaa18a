-- uses: stored_figures
SELECT 'country' AS row_level, country_code AS entity, * FROM stored_figures
UNION ALL
SELECT 'bloc', bloc, * FROM stored_figures
