SELECT file_path, snapshot_date,
       CAST(json_array_length(TRY_CAST(content AS JSON)) AS BIGINT) AS elements,
       CASE WHEN TRY_CAST(content AS JSON) IS NULL THEN 'corrupt'
            WHEN json_array_length(TRY_CAST(content AS JSON)) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM raw_files
