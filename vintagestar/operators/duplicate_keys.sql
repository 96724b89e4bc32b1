WITH k AS (
    SELECT 'country_dim' AS table_name, 'country_key' AS key_columns, count(*) AS n FROM country_dim WHERE country_key IS NOT NULL GROUP BY country_key
    UNION ALL SELECT 'indicator_dim', 'indicator_key', count(*) FROM indicator_dim WHERE indicator_key IS NOT NULL GROUP BY indicator_key
    UNION ALL SELECT 'time_dim', 'time_key', count(*) FROM time_dim WHERE time_key IS NOT NULL GROUP BY time_key
    UNION ALL SELECT 'gdp_fact', 'measurement_id', count(*) FROM gdp_fact WHERE measurement_id IS NOT NULL GROUP BY measurement_id
    UNION ALL SELECT 'gdp_fact', 'country_key,time_key,indicator_key', count(*) FROM gdp_fact
        WHERE country_key IS NOT NULL AND time_key IS NOT NULL AND indicator_key IS NOT NULL
        GROUP BY country_key, time_key, indicator_key
),
all_keys AS (
    SELECT * FROM (VALUES ('country_dim', 'country_key'), ('indicator_dim', 'indicator_key'),
                          ('time_dim', 'time_key'), ('gdp_fact', 'measurement_id'),
                          ('gdp_fact', 'country_key,time_key,indicator_key')) v(table_name, key_columns)
)
SELECT a.table_name, a.key_columns,
       count(k.n) FILTER (WHERE k.n > 1) AS duplicate_keys,
       coalesce(sum(k.n - 1) FILTER (WHERE k.n > 1), 0) AS excess_rows
FROM all_keys a LEFT JOIN k USING (table_name, key_columns)
GROUP BY a.table_name, a.key_columns
