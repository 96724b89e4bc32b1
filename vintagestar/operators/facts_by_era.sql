SELECT f.indicator_key, t.era, count(*) AS facts, count(f.gdp_usd) AS valued,
       avg(f.gdp_usd) AS avg_gdp_usd
FROM gdp_fact f JOIN time_dim t ON f.time_key = t.time_key
GROUP BY f.indicator_key, t.era
