SELECT DISTINCT value,
       CASE WHEN regexp_matches(value, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)\s*$')
            THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS gdp_usd
FROM observations_raw
