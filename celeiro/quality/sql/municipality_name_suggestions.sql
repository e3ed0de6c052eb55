WITH unmatched AS (
    SELECT municipio, uf, n_rows FROM resolve_municipality_name
    WHERE municipio IS NOT NULL AND uf IS NOT NULL AND codigo_ibge IS NULL
), nearest AS (
    SELECT municipio, u.uf, codigo_ibge AS codigo_sugerido, nome AS nome_sugerido,
        levenshtein({municipio:fold}, {nome:fold})::INTEGER AS distance
    FROM unmatched u JOIN dim_municipality m ON m.uf = upper({u.uf:trim})
    QUALIFY distance <= 2 AND row_number() OVER (PARTITION BY municipio, u.uf ORDER BY distance, codigo_ibge) = 1
)
SELECT * FROM unmatched LEFT JOIN nearest USING (municipio, uf)
