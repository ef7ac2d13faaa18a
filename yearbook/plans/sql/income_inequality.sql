-- uses: stored_figures
WITH steps AS (
    -- Each step between neighbouring incomes separates everyone up to it from everyone beyond it.
    SELECT
        year, population AS people, gdp_per_capita AS income,
        coalesce(lead(gdp_per_capita) OVER ladder - gdp_per_capita, 0) AS step,
        sum(population) OVER ladder AS below, sum(population) OVER (PARTITION BY year) AS everyone
    FROM stored_figures WHERE gdp_per_capita > 0 AND population > 0
    WINDOW ladder AS (PARTITION BY year ORDER BY gdp_per_capita, country_code)
)
SELECT
    year, count(*) AS countries, sum(people) AS population, sum(people * income) / sum(people) AS mean_income,
    sum(step * below * (everyone - below)) / (sum(people) * sum(people * income)) AS gini
FROM steps
GROUP BY year
