WITH estimates AS (
    SELECT cultura, uf, ano_agricola, {split_part(ano_agricola, '/', 1):trim} AS start,
        nullif({producao_mil_t:sum}, 0) AS estimate
    FROM etl_conab_production WHERE feed = (SELECT min(feed) FROM etl_conab_production) GROUP BY ALL
), actuals AS (
    SELECT cultura, uf, ano, nullif({qtde_produzida_ton:sum}, 0) / 1000 AS actual
    FROM etl_pam JOIN dim_municipality USING (codigo_ibge) GROUP BY ALL
)
SELECT e.cultura, e.uf, ano_agricola AS ano_safra, {estimate:cents} AS estimativa_conab_mil_t,
    {actual:cents} AS realizado_ibge_pam_mil_t, {(actual - estimate) / estimate * 100:cents} AS variacao_margem_erro,
    CASE WHEN abs(variacao_margem_erro) <= 5 THEN 'Excelente (≤5%)'
        WHEN abs(variacao_margem_erro) <= 15 THEN 'Boa (5–15%)'
        WHEN abs(variacao_margem_erro) <= 30 THEN 'Regular (15–30%)'
        WHEN abs(variacao_margem_erro) > 30 THEN 'Fraca (>30%)' END AS acuracidade_relatorio
FROM estimates e
LEFT JOIN actuals a ON a.cultura = e.cultura AND a.uf = upper(e.uf) AND a.ano = TRY_CAST(start AS INTEGER)
WHERE regexp_full_match(start, '[0-9]{1,4}')
