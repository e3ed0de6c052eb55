SELECT * FROM (VALUES
    ('fato_producao_pam', 'sidra', (SELECT count(*) FROM pam_valores), (SELECT count(*) FROM etl_pam)),
    ('fato_risco_zarc', 'zarc', (SELECT count(*) FROM zarc_riscos), (SELECT count(*) FROM etl_climate_risk)),
    ('fato_producao_conab', 'conab', (SELECT count(*) FROM forecast_rows), (SELECT count(*) FROM etl_conab_production)),
    ('fato_precos_conab_mensal', 'conab',
        (SELECT count(*) FROM price_rows WHERE feed LIKE '%mensal'), (SELECT count(*) FROM etl_prices_monthly)),
    ('fato_precos_conab_semanal', 'conab',
        (SELECT count(*) FROM price_rows WHERE feed LIKE '%semanal'), (SELECT count(*) FROM etl_prices_weekly)),
    ('fato_agrofit', 'agrofit', (SELECT count(*) FROM agrofit_produtos), (SELECT count(*) FROM etl_pesticides)),
    ('fato_registro_cultivares', 'cultivares',
        (SELECT count(*) FROM rnc_cultivares), (SELECT count(*) FROM etl_cultivars)),
    ('fato_fertilizantes_estabelecimentos', 'fertilizantes',
        (SELECT count(*) FROM sipeagro_estabelecimentos), (SELECT count(*) FROM etl_fertiliser_sites)),
    ('fato_sigef_producao', 'sigef', (SELECT count(*) FROM sigef_campos), (SELECT count(*) FROM etl_seed_fields)),
    ('fato_sigef_reserva_semente', 'sigef',
        (SELECT count(*) FROM sigef_reservas), (SELECT count(*) FROM etl_seed_reserves)),
    ('fato_meteorologia', 'open_meteo', (SELECT count(*) FROM clima_respostas), (SELECT count(*) FROM etl_weather)),
    ('fato_ndvi_satelite', 'ndvi', (SELECT count(*) FROM ndvi_safras), (SELECT count(*) FROM etl_ndvi))
) AS loads (table_name, source, raw_rows, stored_rows)
