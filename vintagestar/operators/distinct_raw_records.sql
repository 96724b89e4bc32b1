SELECT indicator, country, countryiso3code, date, value, unit, obs_status, "decimal",
    list(snapshot_date ORDER BY snapshot_date) AS snapshot_dates
FROM observations_raw
GROUP BY ALL
