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
summary AS (
    SELECT country_name, country_iso3, avg(gdp_usd) AS avg_gdp_usd, count(gdp_usd) AS year_count
    FROM staging GROUP BY country_name, country_iso3
),
ranked AS (
    SELECT *, CAST(row_number() OVER (ORDER BY avg_gdp_usd DESC NULLS LAST,
                                      country_iso3 COLLATE "C" ASC NULLS FIRST,
                                      country_name COLLATE "C" ASC NULLS FIRST) AS INTEGER) AS rank
    FROM summary
)
SELECT * FROM ranked WHERE rank <= 10
