SELECT measurement_id, country_key, time_key, indicator_key, gdp_usd, loaded_at FROM gdp_fact
