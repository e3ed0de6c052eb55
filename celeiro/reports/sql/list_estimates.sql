SELECT row_number() OVER (ORDER BY uf, safra, area_plantada_mil_ha, producao_mil_t, produtividade_t_ha) AS id_conab,
    uf, ano_agricola, safra, area_plantada_mil_ha, producao_mil_t, produtividade_t_ha, cultura,
    count(*) OVER () AS total, 1 AS page, 20 AS page_size, (total + 19) // 20 AS total_pages
FROM etl_conab_production
WHERE feed = (SELECT min(feed) FROM etl_conab_production) AND cultura = 'milho' AND ano_agricola = '2023/24'
QUALIFY id_conab <= 20
