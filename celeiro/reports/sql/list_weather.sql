SELECT row_number() OVER (ORDER BY data, precipitacao_total_mm, temp_media_c, nome, uf) AS id_meteo,
    data, precipitacao_total_mm, temp_media_c, umidade_media, nome AS municipio_nome, uf,
    count(*) OVER () AS total, 3 AS page, 20 AS page_size, (total + 19) // 20 AS total_pages
FROM etl_weather JOIN dim_municipality USING (codigo_ibge)
WHERE data BETWEEN DATE '2023-12-15' AND DATE '2024-01-31'
QUALIFY id_meteo BETWEEN 41 AND 60
