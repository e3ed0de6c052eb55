SELECT codigo_ibge, data, precipitacao_total_mm, temp_max_c, temp_min_c, temp_media_c,
    NULL::DOUBLE AS umidade_media, 'OPEN-METEO' AS estacao_id
FROM latest_days
