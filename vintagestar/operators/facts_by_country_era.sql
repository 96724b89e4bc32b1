SELECT f.country_key, c.country_name, f.indicator_key, t.era,
       count(*) AS facts, count(f.gdp_usd) AS valued, avg(f.gdp_usd) AS avg_gdp_usd
FROM gdp_fact f
JOIN (SELECT country_key, max(country_name) AS country_name FROM country_dim GROUP BY country_key) c
  ON c.country_key = f.country_key
JOIN time_dim t ON t.time_key = f.time_key
GROUP BY f.country_key, c.country_name, f.indicator_key, t.era
