SELECT * FROM gdp_fact
WHERE country_key NOT IN (SELECT country_key FROM country_removals)
