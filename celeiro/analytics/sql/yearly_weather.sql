SELECT codigo_ibge, year(data)::INTEGER AS ano, count(precipitacao_total_mm)::INTEGER AS observed_days,
    {precipitacao_total_mm:sum} AS rain_mm, {temp_media_c:mean} AS temp_media_c,
    (count(*) FILTER (temp_min_c <= 2))::INTEGER AS frost_days
FROM etl_weather
GROUP BY ALL
