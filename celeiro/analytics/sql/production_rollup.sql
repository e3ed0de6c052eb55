SELECT ano, ['cultura_uf', 'cultura', 'uf', 'total'][grouping(h.cultura, h.uf) + 1] AS nivel,
    coalesce(h.cultura, 'TOTAL') AS cultura, coalesce(h.uf, 'TOTAL') AS uf, count(DISTINCT codigo_ibge) AS n_municipios,
    sum(h.area_plantada_ha) AS area_plantada_ha, sum(h.qtde_produzida_ton) AS qtde_produzida_ton,
    sum(valor_producao_mil_reais) AS valor_producao_mil_reais,
    sum(h.qtde_produzida_ton) FILTER (h.yield_t_ha IS NOT NULL)
        / sum(h.area_plantada_ha) FILTER (h.yield_t_ha IS NOT NULL) AS yield_t_ha
FROM harvest_yields h
GROUP BY ano, CUBE (h.cultura, h.uf)
