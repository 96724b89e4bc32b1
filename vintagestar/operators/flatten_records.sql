SELECT snapshot_date, country."value" AS country_name, country.id AS country_iso3,
       indicator.id AS indicator_id, date, value
FROM observations_raw
