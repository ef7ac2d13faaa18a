-- uses: figures
WITH centred AS (
    SELECT *, median(value) OVER series AS median_value FROM figures
    WINDOW series AS (PARTITION BY country_code, indicator_name)
    QUALIFY count(*) OVER series >= 8
), spread AS (
    SELECT *, median(abs(value - median_value)) OVER (PARTITION BY country_code, indicator_name) AS mad FROM centred
)
SELECT *, 0.6745 * (value - median_value) / mad AS robust_z FROM spread WHERE mad > 0 AND abs(robust_z) > 3.5
