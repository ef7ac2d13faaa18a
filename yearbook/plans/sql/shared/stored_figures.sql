-- The distinct stored rows with their bloc. A measure that is 0 or not finite reads as null.
SELECT cleaned.*, coalesce(countries.bloc, 'none') AS bloc
FROM (
    SELECT DISTINCT country_code, year,
        CASE WHEN isfinite(COLUMNS(* EXCLUDE (country_code, country_name, year, load_date)))
            THEN nullif(COLUMNS(* EXCLUDE (country_code, country_name, year, load_date)), 0)
        END AS "\0"
    FROM stored_panel
) cleaned LEFT JOIN countries USING (country_code)
