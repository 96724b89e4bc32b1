SELECT snapshot_date,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE regexp_matches(value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$')) AS kept_rows,
       count(*) - count(*) FILTER (WHERE regexp_matches(value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$')) AS dropped_rows,
       count(*) FILTER (WHERE epoch_us(landed_at) >= (CAST(snapshot_date - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000) AS late_rows
FROM observations_raw
GROUP BY snapshot_date
