WITH cultivars AS (
    SELECT cultura, count(DISTINCT nr_registro) AS n_cultivars FROM etl_cultivars
    WHERE situacao ILIKE '%REGISTRAD%' GROUP BY cultura
), seed AS (
    SELECT cultura, nullif({producao_bruta_t:sum}, 0) AS tonnes FROM etl_seed_fields GROUP BY cultura
), products AS (
    SELECT cultura, count(*) AS n_entries, list_sort(list_distinct(list(marca_comercial)))[1:20] AS brands
    FROM etl_pesticides GROUP BY cultura
), pests AS (
    SELECT cultura, list(praga_comum ORDER BY n DESC, praga_comum)[1:10] AS names
    FROM (SELECT cultura, praga_comum, count(*) AS n FROM etl_pesticides WHERE praga_comum IS NOT NULL GROUP BY ALL)
    GROUP BY cultura
)
SELECT cultura, coalesce(n_cultivars, 0) AS cultivares_ativos, {tonnes:cents} AS volume_sementes_sigef_ton,
    coalesce(brands, []) AS defensivos_recomendados, coalesce(names, []) AS principais_pragas_alvo,
    CASE WHEN n_entries >= 100 THEN 'Alto' WHEN n_entries >= 30 THEN 'Médio' ELSE 'Baixo' END AS grau_de_tecnologia
FROM tracked_crops
LEFT JOIN cultivars USING (cultura) LEFT JOIN seed USING (cultura)
LEFT JOIN products USING (cultura) LEFT JOIN pests USING (cultura)
