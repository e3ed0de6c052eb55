WITH spellings AS (
    SELECT {municipio:value} AS municipio, {uf:value} AS uf FROM sigef_campos
    UNION ALL SELECT {municipio:value}, {uf:value} FROM sigef_reservas
)
SELECT municipio, uf, codigo_ibge, count(*) AS n_rows
FROM spellings LEFT JOIN municipality_names ON place = lower({municipio:trim}) AND state = upper(uf)
GROUP BY ALL
