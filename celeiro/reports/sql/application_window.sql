WITH months AS (
    SELECT codigo_ibge, strftime(data, '%Y-%m') AS mes_referencia, {precipitacao_total_mm:sum} AS rain
    FROM etl_weather GROUP BY ALL
), supply AS (
    SELECT uf, count(*) AS sites FROM etl_fertiliser_sites WHERE status_registro ILIKE '%ATIVO%' GROUP BY uf
)
SELECT codigo_ibge, mes_referencia, nome AS municipio, uf, coalesce(sites, 0) AS estabelecimentos_insumos,
    {rain:cents} AS acumulado_chuvas_mm,
    CASE WHEN rain IS NOT NULL THEN rain BETWEEN 50 AND 200 AND coalesce(sites, 0) >= 3 END
        AS janela_perfeita_aplicacao,
    CASE WHEN sites >= 50 THEN 'Alta' WHEN sites >= 15 THEN 'Média' WHEN sites >= 1 THEN 'Baixa'
        ELSE 'Sem cobertura' END AS capacidade_de_atendimento
FROM months JOIN dim_municipality USING (codigo_ibge) LEFT JOIN supply USING (uf)
