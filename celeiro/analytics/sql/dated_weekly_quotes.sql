SELECT *, {data_referencia:date} AS week_start
FROM loaded_prices
WHERE feed = 'precos_mun_semanal' AND valor_kg > 0 AND week_start IS NOT NULL
