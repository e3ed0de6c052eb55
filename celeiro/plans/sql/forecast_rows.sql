SELECT feed, {produto:value} AS cultura, {uf:value|trim} AS uf, {ano_agricola:value|trim} AS ano_agricola,
    {dsc_safra_previsao:value|trim} AS safra, {area_plantada_mil_ha:number} AS area_plantada_mil_ha,
    {producao_mil_t:number} AS producao_mil_t, {produtividade_mil_ha_mil_t:number} AS produtividade_t_ha
FROM conab_safras
WHERE feed IN ('producao_historica', 'producao_estimativa')
