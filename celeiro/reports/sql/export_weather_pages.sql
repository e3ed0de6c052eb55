SELECT row_number() OVER (ORDER BY data, precipitacao_total_mm, temp_media_c, nome, uf) AS id_meteo,
    (id_meteo + 99) // 100 AS page, data, precipitacao_total_mm, temp_media_c, nome AS municipio_nome, uf,
    count(*) OVER () AS total, (total + 99) // 100 AS total_pages
FROM etl_weather JOIN dim_municipality USING (codigo_ibge)
WHERE year(data) = 2024
