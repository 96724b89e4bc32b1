SELECT 'country_dim' AS table_name, 'country_key' AS column_name, count(*) FILTER (WHERE country_key IS NULL) AS nulls FROM country_dim
UNION ALL SELECT 'country_dim', 'country_name', count(*) FILTER (WHERE country_name IS NULL) FROM country_dim
UNION ALL SELECT 'indicator_dim', 'indicator_key', count(*) FILTER (WHERE indicator_key IS NULL) FROM indicator_dim
UNION ALL SELECT 'time_dim', 'time_key', count(*) FILTER (WHERE time_key IS NULL) FROM time_dim
UNION ALL SELECT 'time_dim', 'year', count(*) FILTER (WHERE year IS NULL) FROM time_dim
UNION ALL SELECT 'time_dim', 'decade', count(*) FILTER (WHERE decade IS NULL) FROM time_dim
UNION ALL SELECT 'gdp_fact', 'measurement_id', count(*) FILTER (WHERE measurement_id IS NULL) FROM gdp_fact
UNION ALL SELECT 'gdp_fact', 'country_key', count(*) FILTER (WHERE country_key IS NULL) FROM gdp_fact
UNION ALL SELECT 'gdp_fact', 'time_key', count(*) FILTER (WHERE time_key IS NULL) FROM gdp_fact
UNION ALL SELECT 'gdp_fact', 'indicator_key', count(*) FILTER (WHERE indicator_key IS NULL) FROM gdp_fact
