-- uses: score_inputs
WITH means AS (
    SELECT country_code, bloc, indicator_name, round(avg(value), 9) AS mean
    FROM score_inputs
    WHERE year >= 2015 AND indicator_name IN ('gdp_growth_pct', 'population_growth_pct', 'fdi over gdp')
    GROUP BY ALL
), scaled AS (
    SELECT *, coalesce((mean - min(mean) OVER peers) / nullif(max(mean) OVER peers - min(mean) OVER peers, 0), 0.5)
        AS place
    FROM means WINDOW peers AS (PARTITION BY bloc, indicator_name)
), scores AS (
    SELECT country_code, bloc, count(*)::INTEGER AS components, avg(place) AS score FROM scaled GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY bloc ORDER BY round(score, 9) DESC)::INTEGER AS score_rank FROM scores
