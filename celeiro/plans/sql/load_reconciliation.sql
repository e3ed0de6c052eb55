-- Loads that need no crop are given the label of a tracked one.
WITH zoning AS (
    SELECT nome_cultura, geocodigo, list_value(*COLUMNS('^dec[0-9]+$')) AS cells FROM zarc_riscos
), coded (table_name, is_bad, is_blank, label, code) AS (
    SELECT 'fato_producao_pam', false,
        {d1n:value} IS NULL OR {d3n:number|whole} IS NULL OR {v:number} IS NULL
            OR NOT regexp_matches(concat(d2n), 'Área plantada|Área colhida|Quantidade produzida|Valor da produção'),
        cultura_raw, {d1c:code}
    FROM pam_valores
    UNION ALL
    SELECT 'fato_risco_zarc', {nome_cultura:value} IS NULL OR {geocodigo:value} IS NULL,
        list_count([{cell:value} FOR cell IN cells]) = 0, nome_cultura, {geocodigo:code}
    FROM zoning
    UNION ALL
    SELECT 'fato_meteorologia', false, linha NOT IN (SELECT linha FROM answered_days WHERE data IS NOT NULL), 'soja',
        {codigo_ibge:code}
    FROM clima_respostas
    UNION ALL
    SELECT 'fato_ndvi_satelite', coalesce(ano, 0) <= 1900 OR greatest(abs(ndvi_max_safra), abs(ndvi_mean_safra), 0) > 1,
        false, 'soja', {codigo_ibge:code}
    FROM vegetation_rows
    WHERE codigo_ibge IS NOT NULL
), seeds AS (
    SELECT 'fato_sigef_producao' AS table_name, especie, area, municipio, uf FROM sigef_campos
    UNION ALL
    SELECT 'fato_sigef_reserva_semente', especie, areatotal, municipio, uf FROM sigef_reservas
), judged (table_name, is_bad, is_blank, label, is_placed) AS (
    SELECT table_name, is_bad, is_blank, label, codigo_ibge IS NOT NULL
    FROM coded LEFT JOIN dim_municipality ON codigo_ibge = code
    UNION ALL
    SELECT table_name, {especie:value} IS NULL OR coalesce({area:points|number}, 0) < 0, false, especie,
        codigo_ibge IS NOT NULL
    FROM seeds LEFT JOIN municipality_names ON place = lower({municipio:value|trim}) AND state = upper({uf:value})
    UNION ALL
    SELECT 'fato_producao_conab',
        cultura IS NULL OR least(area_plantada_mil_ha, producao_mil_t, produtividade_t_ha, 0) < 0,
        false, cultura, true
    FROM forecast_rows
    UNION ALL
    SELECT 'fato_precos_conab_' || split_part(feed, '_', 3),
        cultura IS NULL OR ano <= 1900 OR coalesce(valor_kg, 0) < 0,
        false, cultura, true
    FROM price_rows
    UNION ALL
    SELECT 'fato_agrofit', {cultura:value} IS NULL, false, cultura, true FROM agrofit_produtos
    UNION ALL
    SELECT 'fato_registro_cultivares', false, false, min_by(cultura, linha), true
    FROM clean_cultivar_registry
    WHERE cultivar IS NOT NULL AND cultura IS NOT NULL
    GROUP BY nr_registro
), fates AS (
    SELECT table_name, CASE WHEN is_blank THEN 'skipped' WHEN {label:fold|crop} IS NULL THEN 'untracked'
        WHEN NOT is_placed THEN 'unplaced' ELSE 'eligible' END AS fate
    FROM judged
    WHERE NOT is_bad
), counted AS (
    SELECT table_name, raw_rows, quarantined_rows, count(*) FILTER (fate = 'skipped') AS skipped_rows,
        count(*) FILTER (fate = 'untracked') AS untracked_rows, count(*) FILTER (fate = 'unplaced') AS unplaced_rows,
        CASE WHEN source IN ('sidra', 'zarc') THEN count(*) FILTER (fate = 'eligible')
            WHEN source = 'open_meteo' THEN (SELECT count(DISTINCT linha) FROM latest_days)
            ELSE stored_rows END AS used_rows,
        stored_rows
    FROM ingest_all_sources LEFT JOIN fates USING (table_name)
    GROUP BY table_name, source, raw_rows, quarantined_rows, stored_rows
)
SELECT table_name, raw_rows, quarantined_rows, skipped_rows, untracked_rows, unplaced_rows,
    raw_rows - quarantined_rows - skipped_rows - untracked_rows - unplaced_rows - used_rows AS superseded_rows,
    used_rows, stored_rows
FROM counted
