WITH cleaned AS (
    SELECT
        country."value" AS country_name,
        country.id AS country_iso3,
        indicator.id AS indicator_id,
        TRY_CAST(regexp_extract(date, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS year,
        CASE WHEN regexp_matches(value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$')
             THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS gdp_usd,
        snapshot_date
    FROM observations_raw
),
staging AS (
    SELECT * FROM cleaned WHERE gdp_usd IS NOT NULL
)
SELECT 'staging' AS table_name, 'country_name' AS column_name, 100 AS "limit", count(*) FILTER (WHERE length(rtrim(country_name, ' ')) > 100) AS violations FROM staging
UNION ALL SELECT 'staging', 'country_iso3', 3, count(*) FILTER (WHERE length(rtrim(country_iso3, ' ')) > 3) FROM staging
UNION ALL SELECT 'staging', 'indicator_id', 20, count(*) FILTER (WHERE length(rtrim(indicator_id, ' ')) > 20) FROM staging
UNION ALL SELECT 'country_dim', 'country_key', 3, count(*) FILTER (WHERE length(rtrim(country_key, ' ')) > 3) FROM country_dim
UNION ALL SELECT 'country_dim', 'country_name', 100, count(*) FILTER (WHERE length(rtrim(country_name, ' ')) > 100) FROM country_dim
UNION ALL SELECT 'country_dim', 'region', 100, count(*) FILTER (WHERE length(rtrim(region, ' ')) > 100) FROM country_dim
UNION ALL SELECT 'country_dim', 'income_level', 50, count(*) FILTER (WHERE length(rtrim(income_level, ' ')) > 50) FROM country_dim
UNION ALL SELECT 'indicator_dim', 'indicator_key', 20, count(*) FILTER (WHERE length(rtrim(indicator_key, ' ')) > 20) FROM indicator_dim
UNION ALL SELECT 'indicator_dim', 'indicator_name', 100, count(*) FILTER (WHERE length(rtrim(indicator_name, ' ')) > 100) FROM indicator_dim
UNION ALL SELECT 'time_dim', 'era', 20, count(*) FILTER (WHERE length(rtrim(era, ' ')) > 20) FROM time_dim
UNION ALL SELECT 'gdp_fact', 'country_key', 3, count(*) FILTER (WHERE length(rtrim(country_key, ' ')) > 3) FROM gdp_fact
UNION ALL SELECT 'gdp_fact', 'indicator_key', 20, count(*) FILTER (WHERE length(rtrim(indicator_key, ' ')) > 20) FROM gdp_fact
