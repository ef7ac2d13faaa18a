-- uses: view_rows
SELECT
    row_number() OVER (ORDER BY country_name, country_code, year) AS line_no,
    CASE WHEN regexp_matches(country_name, '[,"\r\n]') THEN '"' || replace(country_name, '"', '""') || '"'
        ELSE country_name
    END || ',' || year || ',' || array_to_string(list_transform(
        [*COLUMNS(* EXCLUDE (country_code, country_name, year))],
        lambda number: rtrim(rtrim(printf('%.2f', number), '0'), '.')
    ), ',') AS line
FROM view_rows
