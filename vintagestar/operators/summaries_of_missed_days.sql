WITH cleaned AS (
    SELECT
        country."value" AS country_name,
        country.id AS country_iso3,
        CASE WHEN regexp_matches(value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$')
             THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS gdp_usd,
        snapshot_date
    FROM observations_raw
),
days AS (
    SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS run_date FROM load_runs
),
missed AS (
    SELECT run_date, CAST(coalesce(max(attempt), 0) + 1 AS INTEGER) AS attempt
    FROM days LEFT JOIN load_runs ON snapshot_date = run_date
    GROUP BY run_date
    HAVING count(*) FILTER (WHERE status = 'complete') = 0
),
summed AS (
    SELECT run_date, attempt, country_name, country_iso3, avg(gdp_usd) AS avg_gdp_usd, count(*) AS year_count
    FROM missed JOIN cleaned ON snapshot_date <= run_date
    WHERE gdp_usd IS NOT NULL
    GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (
    PARTITION BY run_date
    ORDER BY avg_gdp_usd DESC NULLS LAST, country_iso3 NULLS FIRST, country_name NULLS FIRST
) AS INTEGER) AS rank
FROM summed
