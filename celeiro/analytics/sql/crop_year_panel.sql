SELECT cultura, codigo_ibge, ano, uf, area_plantada_ha, yield_t_ha,
    (SELECT CASE WHEN count(e.yield_t_ha) >= 3 THEN avg(e.yield_t_ha) END FROM harvest_yields e
     WHERE e.cultura = h.cultura AND e.codigo_ibge = h.codigo_ibge AND h.ano::BIGINT - e.ano BETWEEN 1 AND 5)
        AS usual_yield_t_ha,
    coalesce(observed_days, 0) AS observed_days, rain_mm, temp_media_c, coalesce(frost_days, 0) AS frost_days,
    ndvi_mean_safra, ndvi_max_safra
FROM harvest_yields h LEFT JOIN yearly_weather USING (codigo_ibge, ano) LEFT JOIN etl_ndvi USING (codigo_ibge, ano)
