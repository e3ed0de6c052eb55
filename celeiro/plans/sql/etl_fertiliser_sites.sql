WITH sites AS (
    SELECT linha, {numero_registro_estabelecimento:value|trim} AS nr_registro_estabelecimento,
        {unidade_da_federacao:value|trim} AS uf, {municipio:value|trim} AS municipio,
        {status_do_registro:value|trim} AS status_registro, {cnpj:value|trim} AS cnpj,
        {razao_social:value|trim} AS razao_social, {nome_fantasia:value|trim} AS nome_fantasia,
        {area_atuacao:value|trim} AS area_atuacao, {atividade:value|trim} AS atividade,
        {classificacao:value|trim} AS classificacao
    FROM sipeagro_estabelecimentos
)
SELECT nr_registro_estabelecimento, uf, municipio, codigo_ibge, status_registro, cnpj, razao_social, nome_fantasia,
    area_atuacao, atividade, classificacao
FROM sites LEFT JOIN municipality_names ON place = lower(municipio) AND state = upper(uf)
QUALIFY row_number() OVER (PARTITION BY nr_registro_estabelecimento ORDER BY linha) = 1
