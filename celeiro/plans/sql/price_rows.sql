SELECT feed, {produto:value} AS cultura, {uf:value|trim} AS uf, {cod_ibge:value|trim} AS cod_municipio_ibge,
    coalesce({ano:number|whole}, 0) AS ano, coalesce({mes:number|whole}, 0) AS mes,
    coalesce({semana:number|whole}, 0) AS semana, {data_inicial_final_semana:value|trim} AS data_referencia,
    {dsc_nivel_comercializacao:value|trim} AS nivel_comercializacao, {valor_produto_kg:points|number} AS valor_kg,
    recebido_em
FROM conab_precos
WHERE feed IN ('precos_uf_mensal', 'precos_mun_mensal', 'precos_uf_semanal', 'precos_mun_semanal')
