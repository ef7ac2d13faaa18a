-- One request per listed country and indicator.
SELECT country_code, unnest((SELECT list(indicator_code) FROM indicators)) AS indicator_code FROM countries
