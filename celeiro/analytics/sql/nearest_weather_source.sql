SELECT here AS codigo_ibge, (row_number() OVER (PARTITION BY here ORDER BY {km:exact}, there))::INTEGER AS nearness,
    there AS codigo_doador, km AS distance_km
FROM distances
WHERE here NOT IN (SELECT codigo_ibge FROM etl_weather) AND there IN (SELECT codigo_ibge FROM etl_weather)
QUALIFY nearness <= 3
