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
),
per_snapshot AS (
    SELECT country_iso3, indicator_id, year, snapshot_date, max(gdp_usd) AS value
    FROM staging
    WHERE country_iso3 IS NOT NULL AND indicator_id IS NOT NULL AND year IS NOT NULL
    GROUP BY 1, 2, 3, 4
),
chained AS (
    SELECT *,
           lag(snapshot_date) OVER w AS previous_snapshot_date,
           lag(value) OVER w AS previous_value
    FROM per_snapshot
    WINDOW w AS (PARTITION BY country_iso3, indicator_id, year ORDER BY snapshot_date)
)
SELECT country_iso3, indicator_id, year, snapshot_date, previous_snapshot_date, previous_value, value
FROM chained
WHERE previous_snapshot_date IS NOT NULL
  AND NOT (value IS NOT DISTINCT FROM previous_value
           OR (isnan(value) AND isnan(previous_value)))
