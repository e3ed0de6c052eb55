WITH checked AS (
    SELECT 'zarc' AS data_contract, 'fato_risco_zarc' AS table_name,
        [('cod_municipio_ibge', {geocodigo:value} IS NULL, NULL::DOUBLE),
         ('cultura', {nome_cultura:value} IS NULL, NULL)] AS checks
    FROM zarc_riscos
    UNION ALL
    SELECT 'conab_producao', 'fato_producao_conab',
        [('cultura', cultura IS NULL, NULL), ('area_plantada_mil_ha', area_plantada_mil_ha < 0, area_plantada_mil_ha),
         ('producao_mil_t', producao_mil_t < 0, producao_mil_t),
         ('produtividade_t_ha', produtividade_t_ha < 0, produtividade_t_ha)]
    FROM forecast_rows
    UNION ALL
    SELECT 'conab_precos', 'fato_precos_conab_' || split_part(feed, '_', 3),
        [('cultura', cultura IS NULL, NULL), ('ano', ano <= 1900, ano::DOUBLE), ('valor_kg', valor_kg < 0, valor_kg)]
    FROM price_rows
    UNION ALL
    SELECT 'agrofit', 'fato_agrofit', [('cultura', {cultura:value} IS NULL, NULL)] FROM agrofit_produtos
    UNION ALL
    SELECT 'cultivares', 'fato_registro_cultivares',
        [('cultivar', cultivar IS NULL, NULL), ('cultura', cultura IS NULL, NULL)]
    FROM clean_cultivar_registry
    UNION ALL
    SELECT 'sigef_producao', 'fato_sigef_producao',
        [('cultura', {especie:value} IS NULL, NULL), ('area_ha', {area:points|number} < 0, {area:points|number})]
    FROM sigef_campos
    UNION ALL
    SELECT 'sigef_reserva', 'fato_sigef_reserva_semente',
        [('cultura', {especie:value} IS NULL, NULL),
         ('area_total_ha', {areatotal:points|number} < 0, {areatotal:points|number})]
    FROM sigef_reservas
    UNION ALL
    SELECT 'ndvi', 'fato_ndvi_satelite',
        [('codigo_ibge', codigo_ibge IS NULL, NULL), ('ano', coalesce(ano, 0) <= 1900, ano::DOUBLE),
         ('ndvi_max_safra', abs(ndvi_max_safra) > 1, ndvi_max_safra),
         ('ndvi_mean_safra', abs(ndvi_mean_safra) > 1, ndvi_mean_safra)]
    FROM vegetation_rows
), numbered AS (
    SELECT *, row_number() OVER () AS row_id FROM checked
), outcomes AS (
    SELECT data_contract, table_name, row_id, unnest(checks) AS outcome FROM numbered
)
SELECT data_contract, table_name, row_id, outcome[1] AS column_name, outcome[3] AS failure_value
FROM outcomes
WHERE outcome[2]
