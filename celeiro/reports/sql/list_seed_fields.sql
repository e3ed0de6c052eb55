SELECT row_number() OVER (ORDER BY especie, categoria, area_ha, producao_bruta_t, producao_est_t, nome)
        AS id_sigef_producao,
    safra, especie, categoria, area_ha, producao_bruta_t, producao_est_t, cultura, nome AS municipio_nome, m.uf,
    count(*) OVER () AS total, 1 AS page, 50 AS page_size, (total + 49) // 50 AS total_pages
FROM etl_seed_fields JOIN dim_municipality m USING (codigo_ibge)
WHERE cultura = 'soja' AND m.uf = 'MT' AND safra = '2023/2024'
QUALIFY id_sigef_producao <= 50
