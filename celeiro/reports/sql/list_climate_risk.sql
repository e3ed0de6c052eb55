SELECT row_number() OVER (ORDER BY periodo_plantio, risco_climatico, nome, uf) AS posicao,
    periodo_plantio, tipo_solo, risco_climatico, cultura, nome AS municipio, uf,
    count(*) OVER () AS total, 2 AS page, 100 AS page_size, (total + 99) // 100 AS total_pages
FROM etl_climate_risk JOIN dim_municipality USING (codigo_ibge)
WHERE cultura = 'milho' AND tipo_solo = '2'
QUALIFY posicao BETWEEN 101 AND 200
