SELECT d.* REPLACE (m.codigo_ibge AS codigo_ibge)
FROM answered_days d JOIN dim_municipality m ON m.codigo_ibge = {d.codigo_ibge:code}
WHERE data IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY m.codigo_ibge, data ORDER BY consultado_em DESC, linha DESC, posicao DESC) = 1
