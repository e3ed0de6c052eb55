WITH seed AS (
    SELECT cultura, codigo_ibge, {split_part(safra, '/', 1):trim} AS start, producao_bruta_t AS produced, NULL AS saved
    FROM etl_seed_fields WHERE producao_bruta_t > 0
    UNION ALL
    SELECT cultura, codigo_ibge, {split_part(periodo, '/', 1):trim}, NULL, quantidade_reservada_t
    FROM etl_seed_reserves WHERE quantidade_reservada_t > 0
)
SELECT cultura, uf, TRY_CAST(start AS INTEGER) AS ano, count(produced) AS n_fields,
    coalesce(sum(produced), 0) AS produced_t, count(saved) AS n_declarations, coalesce(sum(saved), 0) AS saved_t,
    saved_t / (saved_t + produced_t) AS saved_share
FROM seed JOIN dim_municipality USING (codigo_ibge)
WHERE regexp_full_match(start, '[0-9]{4}')
GROUP BY 1, 2, 3
