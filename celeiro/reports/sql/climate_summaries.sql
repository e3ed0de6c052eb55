SELECT codigo_ibge, ano, {temp_media_c:cents} AS temp_media_c, NULL::DOUBLE AS umidade_media,
    {rain_mm:cents} AS precipitacao_anual_mm
FROM yearly_weather
WHERE temp_media_c IS NOT NULL
