WITH matched AS (
    SELECT {especie:fold|crop} AS cultura, codigo_ibge, {safra:value} AS safra, especie,
        {categoria:value} AS categoria, {cultivar:value} AS cultivar_raw, municipio, uf, {status:value} AS status,
        {data_do_plantio:date} AS data_plantio, {data_de_colheita:date} AS data_colheita,
        {area:points|number} AS area_ha, {producao_bruta:points|number} AS producao_bruta_t,
        {producao_estimada:points|number} AS producao_est_t
    FROM sigef_campos JOIN municipality_names ON place = lower({municipio:value|trim}) AND state = upper({uf:value})
)
SELECT * FROM matched WHERE cultura IS NOT NULL AND coalesce(area_ha, 0) >= 0
