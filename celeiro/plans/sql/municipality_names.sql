SELECT lower({nome:trim}) AS place, uf AS state, arg_max(codigo_ibge, id_municipio) AS codigo_ibge
FROM dim_municipality
GROUP BY 1, 2
