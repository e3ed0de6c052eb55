WITH spans AS (
    SELECT cultura, codigo_ibge, data_plantio, data_colheita, count(*) AS n_fields
    FROM etl_seed_fields WHERE data_plantio <= data_colheita GROUP BY ALL
)
SELECT s.*, count(data)::INTEGER AS weather_days, sum(precipitacao_total_mm) AS rain_mm,
    sum(greatest(temp_media_c - 10, 0)) FILTER (temp_media_c IS NOT NULL) AS degree_days,
    (count(*) FILTER (temp_min_c <= 2))::INTEGER AS frost_days
FROM spans s LEFT JOIN etl_weather w ON w.codigo_ibge = s.codigo_ibge AND data BETWEEN data_plantio AND data_colheita
GROUP BY ALL
