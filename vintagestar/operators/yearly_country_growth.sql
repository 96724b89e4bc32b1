WITH v AS (
  SELECT indicator_key, time_key, country_key, max(gdp_usd) AS value FROM gdp_fact
  WHERE gdp_usd IS NOT NULL AND country_key IN (SELECT country_key FROM country_dim)
    AND indicator_key IN (SELECT indicator_key FROM indicator_dim) AND time_key IN (SELECT time_key FROM time_dim)
  GROUP BY ALL
), r AS (
  SELECT *, CAST(rank() OVER (PARTITION BY indicator_key, time_key ORDER BY value DESC) AS INT) AS rank FROM v
)
SELECT r.indicator_key, r.time_key, r.country_key, n.country_name, r.value, p.value AS previous_value,
  CASE WHEN p.value <> 0 THEN r.value / p.value - 1 END AS growth, r.rank, p.rank AS previous_rank
FROM r LEFT JOIN r p ON p.indicator_key = r.indicator_key AND p.country_key = r.country_key AND p.time_key = r.time_key - 1
LEFT JOIN (SELECT country_key, max(country_name) AS country_name FROM country_dim GROUP BY ALL) n ON n.country_key = r.country_key
