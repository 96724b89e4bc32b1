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
), candidates AS (
    SELECT country_iso3 AS country_key, year AS time_key, indicator_id AS indicator_key,
           max(gdp_usd) AS gdp_usd
    FROM staging
    WHERE country_iso3 IS NOT NULL AND year IS NOT NULL AND indicator_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT * FROM candidates c
WHERE EXISTS (SELECT 1 FROM country_dim d WHERE d.country_key = c.country_key)
  AND EXISTS (SELECT 1 FROM time_dim d WHERE d.time_key = c.time_key)
  AND EXISTS (SELECT 1 FROM indicator_dim d WHERE d.indicator_key = c.indicator_key)
