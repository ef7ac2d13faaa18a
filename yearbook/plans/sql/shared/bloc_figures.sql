-- uses: figures
SELECT figures.*, coalesce(countries.bloc, 'none') AS bloc
FROM figures LEFT JOIN countries USING (country_code)
