-- Each exported line split into unquoted fields. A line with broken quoting has none.
WITH texts AS (
    SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r\z', '') AS text
    FROM export_lines
), pieces AS (
    SELECT *, regexp_extract_all(text || ',', '("([^"]|"")*"|[^",][^,]*|),') AS pieces FROM texts
)
SELECT file_name, line_no, text, CASE WHEN array_to_string(pieces, '') = text || ',' THEN list_transform(
    pieces, lambda piece: CASE WHEN starts_with(piece, '"') THEN replace(piece[2:-3], '""', '"') ELSE piece[:-2] END
) ELSE [] END AS fields
FROM pieces
