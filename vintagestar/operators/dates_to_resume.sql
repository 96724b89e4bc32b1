WITH log AS (SELECT DISTINCT * FROM load_runs),
days AS (
    SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE) AS snapshot_date
    FROM log
),
per_day AS (
    SELECT snapshot_date, arg_max(status, (run_ts, run_id)) AS last_status, max(attempt) AS max_attempt,
           count(*) FILTER (WHERE status = 'complete') AS completes
    FROM log GROUP BY snapshot_date
)
SELECT d.snapshot_date, p.last_status, CAST(coalesce(p.max_attempt, 0) + 1 AS INTEGER) AS next_attempt,
       (SELECT coalesce(max(batch_id), 0) + 1 FROM log WHERE status = 'complete') AS next_batch_id
FROM days d LEFT JOIN per_day p USING (snapshot_date)
WHERE coalesce(p.completes, 0) = 0
