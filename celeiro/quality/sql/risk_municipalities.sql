SELECT {geocodigo:value|trim} AS cod_municipio_ibge, {municipio:value} AS municipio, {z.uf:value} AS uf,
    count(*) OVER (PARTITION BY cod_municipio_ibge) AS n_rows, codigo_ibge IS NOT NULL AS in_directory
FROM zarc_riscos z LEFT JOIN dim_municipality ON codigo_ibge = {geocodigo:code}
QUALIFY cod_municipio_ibge IS NOT NULL AND row_number() OVER (PARTITION BY cod_municipio_ibge ORDER BY linha) = 1
