SELECT DISTINCT date,
       TRY_CAST(regexp_extract(date, '^\s*([+-]?\d+)(\.\d*)?\s*$', 1) AS INTEGER) AS year
FROM observations_raw
