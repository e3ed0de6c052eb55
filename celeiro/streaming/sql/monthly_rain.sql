SELECT codigo_ibge, strftime(data, '%Y-%m') AS mes_referencia, count(*)::INTEGER AS n_days,
    {precipitacao_total_mm:sum} AS rain_mm, (count(*) FILTER (temp_min_c <= 2))::INTEGER AS frost_days,
    rain_mm BETWEEN 50 AND 200 AS rain_in_window
FROM etl_weather
GROUP BY 1, 2
