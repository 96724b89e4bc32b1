SELECT snapshot_date, country.id AS country_iso3, indicator.id AS indicator_id, date, value,
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'unparsable_value' END AS reason
FROM observations_raw
WHERE NOT coalesce(regexp_matches(value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$'), false)
