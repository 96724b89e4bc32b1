SELECT snapshot_date, landed_at, indicator, country, countryiso3code, date, value, unit, obs_status, decimal
FROM observations_raw WHERE snapshot_date = DATE '2026-11-02'
