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
), names AS (
    SELECT country_iso3 AS country_key, max(country_name COLLATE "C") AS country_name
    FROM staging WHERE country_iso3 IS NOT NULL GROUP BY 1
)
SELECT coalesce(d.country_key, n.country_key) AS country_key,
       CASE WHEN n.country_key IS NOT NULL THEN n.country_name ELSE d.country_name END AS country_name,
       d.region, d.income_level,
       CASE WHEN d.country_key IS NOT NULL AND n.country_key IS NOT NULL THEN 'matched'
            WHEN n.country_key IS NULL THEN 'untouched' ELSE 'inserted' END AS action
FROM country_dim d FULL OUTER JOIN names n ON d.country_key = n.country_key
