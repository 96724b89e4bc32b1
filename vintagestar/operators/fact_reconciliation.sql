WITH raw AS (
    SELECT
        country.id AS country_key,
        TRY_CAST(regexp_extract(date, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS time_key,
        indicator.id AS indicator_key,
        CASE WHEN regexp_matches(value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$')
             THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS measure,
        snapshot_date
    FROM observations_raw
),
per_snapshot AS (
    SELECT country_key, time_key, indicator_key, snapshot_date AS landed_on, max(measure) AS landed_value
    FROM raw
    WHERE country_key IS NOT NULL AND time_key IS NOT NULL AND indicator_key IS NOT NULL
    GROUP BY ALL
),
landed AS (
    SELECT * FROM per_snapshot
    QUALIFY row_number() OVER (PARTITION BY country_key, time_key, indicator_key ORDER BY landed_on DESC) = 1
),
stored AS (
    SELECT country_key, time_key, indicator_key, count(*) AS stored_rows, max(gdp_usd) AS stored_value
    FROM gdp_fact
    GROUP BY ALL
)
SELECT
    country_key, time_key, indicator_key, coalesce(stored_rows, 0) AS stored_rows, stored_value, landed_value, landed_on,
    CASE WHEN stored_rows IS NULL THEN 'missing'
         WHEN landed_on IS NULL THEN 'not_landed'
         WHEN landed_value IS NULL AND stored_value IS NOT NULL THEN 'withdrawn'
         WHEN stored_value IS NOT DISTINCT FROM landed_value THEN 'same'
         ELSE 'differs' END AS status
FROM stored FULL JOIN landed USING (country_key, time_key, indicator_key)
WHERE stored_rows IS NOT NULL OR landed_value IS NOT NULL
