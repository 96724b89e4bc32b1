SELECT measurement_id, 'country_key' AS column_name, country_key AS value FROM gdp_fact f
WHERE NOT EXISTS (SELECT 1 FROM country_dim d WHERE d.country_key = f.country_key)
UNION ALL
SELECT measurement_id, 'time_key', CAST(time_key AS VARCHAR) FROM gdp_fact f
WHERE NOT EXISTS (SELECT 1 FROM time_dim d WHERE d.time_key = f.time_key)
UNION ALL
SELECT measurement_id, 'indicator_key', indicator_key FROM gdp_fact f
WHERE NOT EXISTS (SELECT 1 FROM indicator_dim d WHERE d.indicator_key = f.indicator_key)
