SELECT row_number() OVER (
        ORDER BY ano, area_plantada_ha, area_colhida_ha, qtde_produzida_ton, valor_producao_mil_reais, nome
    ) AS id_producao,
    ano, area_plantada_ha, area_colhida_ha, qtde_produzida_ton, valor_producao_mil_reais, cultura,
    nome AS municipio_nome, uf, count(*) OVER () AS total, 2 AS page, 20 AS page_size, (total + 19) // 20 AS total_pages
FROM etl_pam JOIN dim_municipality USING (codigo_ibge)
WHERE cultura = 'soja' AND uf = 'MT'
QUALIFY id_producao BETWEEN 21 AND 40
