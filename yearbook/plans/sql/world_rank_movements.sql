-- uses: stored_figures
WITH league AS (
    SELECT country_code, year, gdp_usd, rank() OVER (PARTITION BY year ORDER BY gdp_usd DESC) AS world_rank,
        count(*) OVER (PARTITION BY year) AS ranked
    FROM stored_figures WHERE gdp_usd IS NOT NULL
)
SELECT league.*, prior.world_rank AS previous_rank, prior.world_rank - league.world_rank AS places_gained
FROM league LEFT JOIN league prior ON prior.country_code = league.country_code AND prior.year = league.year - 1
