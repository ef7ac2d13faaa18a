-- uses: selected_rows
WITH means AS (
    SELECT scope_id, country_code, component, coalesce(weight, 1) AS weight, round(avg(value), 9) AS mean
    FROM (
        SELECT
            scope_id, country_code,
            unnest(['growth', 'fdi', 'inflation', 'unemployment', 'debt']) AS component,
            unnest([weights.growth, weights.fdi, weights.inflation, weights.unemployment, weights.debt]) AS weight,
            unnest([
                gdp_growth_pct, CASE WHEN gdp_usd > 0 THEN 100 * fdi_inflows_usd / gdp_usd END,
                inflation_pct, unemployment_pct, debt_pct_gdp
            ]) AS value
        FROM selected_rows
    )
    WHERE value IS NOT NULL
    GROUP BY ALL
), scaled AS (
    SELECT *, coalesce((mean - min(mean) OVER peers) / nullif(max(mean) OVER peers - min(mean) OVER peers, 0), 0.5)
        AS place
    FROM means WINDOW peers AS (PARTITION BY scope_id, component)
), scores AS (
    SELECT scope_id, country_code,
        sum(weight * CASE WHEN component IN ('growth', 'fdi') THEN place ELSE 1 - place END) / sum(weight) AS score
    FROM scaled WHERE isfinite(weight) AND weight > 0 GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY scope_id ORDER BY round(score, 9) DESC)::INTEGER AS score_rank
FROM scores
QUALIFY score_rank <= 3
