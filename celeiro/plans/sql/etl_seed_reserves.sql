WITH matched AS (
    SELECT {especie:fold|crop} AS cultura, codigo_ibge, {tipoperiodo:value} AS tipo_periodo,
        {periodo:value} AS periodo, especie, {cultivar:value} AS cultivar_raw, municipio, uf,
        {dataplantio:value} AS data_plantio, {areatotal:points|number} AS area_total_ha,
        {areaplantada:points|number} AS area_plantada_ha, {areaestimada:points|number} AS area_estimada_ha,
        {quantreservada:points|number} AS quantidade_reservada_t
    FROM sigef_reservas JOIN municipality_names ON place = lower({municipio:value|trim}) AND state = upper({uf:value})
)
SELECT * FROM matched WHERE cultura IS NOT NULL AND coalesce(area_total_ha, 0) >= 0
