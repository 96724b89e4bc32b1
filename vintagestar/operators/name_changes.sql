WITH per_snapshot AS (
    SELECT country.id AS country_iso3, snapshot_date, max(country."value" COLLATE "C") AS name
    FROM observations_raw
    WHERE country.id IS NOT NULL AND country."value" IS NOT NULL
    GROUP BY 1, 2
),
chained AS (
    SELECT *,
           lag(snapshot_date) OVER w AS previous_snapshot_date,
           lag(name) OVER w AS previous_name
    FROM per_snapshot
    WINDOW w AS (PARTITION BY country_iso3 ORDER BY snapshot_date)
)
SELECT country_iso3, snapshot_date, previous_snapshot_date, previous_name, name
FROM chained
WHERE previous_snapshot_date IS NOT NULL AND name <> previous_name
