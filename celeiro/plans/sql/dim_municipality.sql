WITH firsts AS (
    SELECT * FROM ibge_municipios
    WHERE {id:value} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY linha) = 1
)
SELECT id AS codigo_ibge, (row_number() OVER (ORDER BY linha))::INTEGER AS id_municipio, {nome:value} AS nome,
    upper(coalesce(
        {microrregiao.mesorregiao.uf.sigla:value}, {regiao_imediata.regiao_intermediaria.uf.sigla:value}, 'XX'
    )) AS uf
FROM firsts
