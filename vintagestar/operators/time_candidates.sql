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
SELECT DISTINCT year AS time_key, year, CAST(trunc(year / 10) * 10 AS INTEGER) AS decade,
       CASE WHEN year < 1990 THEN 'Pre-1990'
                WHEN year BETWEEN 1990 AND 1999 THEN '1990s'
                WHEN year BETWEEN 2000 AND 2009 THEN '2000s'
                WHEN year BETWEEN 2010 AND 2019 THEN '2010s'
                ELSE '2020s' END AS era
FROM staging WHERE year IS NOT NULL
