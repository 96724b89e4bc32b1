SELECT DISTINCT run_id, run_ts, snapshot_date, batch_id, run_dir
FROM load_runs
WHERE status = 'complete'
  AND (run_ts, run_id) = (SELECT max((run_ts, run_id)) FROM load_runs WHERE status = 'complete')
