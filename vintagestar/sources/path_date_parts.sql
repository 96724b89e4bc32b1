WITH p AS (
    SELECT file_path, snapshot_date,
           CASE WHEN file_path LIKE '%year=%' THEN regexp_extract(file_path, '(?:^|/)year=([^/]*)', 1) END AS year,
           CASE WHEN file_path LIKE '%month=%' THEN regexp_extract(file_path, '(?:^|/)month=([^/]*)', 1) END AS month,
           CASE WHEN file_path LIKE '%day=%' THEN regexp_extract(file_path, '(?:^|/)day=([^/]*)', 1) END AS day
    FROM raw_files
)
SELECT file_path, year, month, day,
       TRY_CAST(year || '-' || lpad(month, 2, '0') || '-' || lpad(day, 2, '0') AS DATE) AS path_date,
       TRY_CAST(year || '-' || lpad(month, 2, '0') || '-' || lpad(day, 2, '0') AS DATE) = snapshot_date AS agrees
FROM p
