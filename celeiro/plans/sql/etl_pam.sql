WITH parsed AS (
    SELECT {cultura_raw:fold|crop} AS cultura, {d1c:code} AS codigo_ibge, {d3n:number|whole} AS ano, {v:number} AS v,
        CASE WHEN contains(d2n, 'Valor da produção') THEN 4 WHEN contains(d2n, 'Quantidade produzida') THEN 3
            WHEN contains(d2n, 'Área colhida') THEN 2 WHEN contains(d2n, 'Área plantada') THEN 1 END AS measure
    FROM pam_valores
    WHERE {d1n:value} IS NOT NULL
)
SELECT cultura, codigo_ibge, ano,
    avg(v) FILTER (measure = 1) AS area_plantada_ha, avg(v) FILTER (measure = 2) AS area_colhida_ha,
    avg(v) FILTER (measure = 3) AS qtde_produzida_ton, avg(v) FILTER (measure = 4) AS valor_producao_mil_reais
FROM parsed JOIN dim_municipality USING (codigo_ibge)
WHERE cultura IS NOT NULL AND ano IS NOT NULL AND v IS NOT NULL AND measure IS NOT NULL
GROUP BY ALL
