SELECT 'pam_valores' AS table_name, 'unparsed:v' AS metric, count({v:value}) - count({v:number}) AS n FROM pam_valores
UNION ALL SELECT 'conab_safras', 'unparsed:area_plantada_mil_ha',
    count({area_plantada_mil_ha:value}) - count({area_plantada_mil_ha:number}) FROM conab_safras
UNION ALL SELECT 'conab_safras', 'unparsed:producao_mil_t',
    count({producao_mil_t:value}) - count({producao_mil_t:number}) FROM conab_safras
UNION ALL SELECT 'conab_safras', 'unparsed:produtividade_mil_ha_mil_t',
    count({produtividade_mil_ha_mil_t:value}) - count({produtividade_mil_ha_mil_t:number}) FROM conab_safras
UNION ALL SELECT 'ndvi_safras', 'unparsed:ndvi_max_safra',
    count({ndvi_max_safra:value}) - count({ndvi_max_safra:number}) FROM ndvi_safras
UNION ALL SELECT 'ndvi_safras', 'unparsed:ndvi_mean_safra',
    count({ndvi_mean_safra:value}) - count({ndvi_mean_safra:number}) FROM ndvi_safras
UNION ALL SELECT 'conab_precos', 'unparsed:valor_produto_kg',
    count({valor_produto_kg:value}) - count({valor_produto_kg:points|number}) FROM conab_precos
UNION ALL SELECT 'sigef_campos', 'unparsed:area',
    count({area:value}) - count({area:points|number}) FROM sigef_campos
UNION ALL SELECT 'sigef_campos', 'unparsed:producao_bruta',
    count({producao_bruta:value}) - count({producao_bruta:points|number}) FROM sigef_campos
UNION ALL SELECT 'sigef_campos', 'unparsed:producao_estimada',
    count({producao_estimada:value}) - count({producao_estimada:points|number}) FROM sigef_campos
UNION ALL SELECT 'sigef_campos', 'unparsed:data_do_plantio',
    count({data_do_plantio:value}) - count({data_do_plantio:date}) FROM sigef_campos
UNION ALL SELECT 'sigef_campos', 'unparsed:data_de_colheita',
    count({data_de_colheita:value}) - count({data_de_colheita:date}) FROM sigef_campos
UNION ALL SELECT 'rnc_cultivares', 'unparsed:data_registro',
    count({data_registro:value|undashed}) - count({data_registro:date}) FROM rnc_cultivares
UNION ALL SELECT 'rnc_cultivares', 'unparsed:data_validade',
    count({data_validade:value|undashed}) - count({data_validade:date}) FROM rnc_cultivares
UNION ALL SELECT 'rnc_cultivares', 'spellings_corrected', count(*) FROM registry_rows WHERE nome_comum <> nome_original
UNION ALL SELECT 'rnc_cultivares', 'duplicates_removed', (SELECT count(*) FROM rnc_cultivares) - count(*)
    FROM clean_cultivar_registry
UNION ALL SELECT 'rnc_cultivares', 'alternate_names', count(nome_secundario) FROM clean_cultivar_registry
UNION ALL SELECT 'rnc_cultivares', 'missing_registrations', count(*) - count(nr_registro) FROM clean_cultivar_registry
UNION ALL SELECT 'sipeagro_estabelecimentos', 'missing_registrations',
    count(*) - count({numero_registro_estabelecimento:value}) FROM sipeagro_estabelecimentos
UNION ALL SELECT 'agrofit_produtos', 'distinct_crops', count(DISTINCT {cultura:value|fold}) FROM agrofit_produtos
