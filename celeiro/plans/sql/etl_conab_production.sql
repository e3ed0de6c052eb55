WITH matched AS (SELECT * REPLACE ({cultura:fold|crop} AS cultura) FROM forecast_rows)
SELECT * FROM matched
WHERE cultura IS NOT NULL AND least(area_plantada_mil_ha, producao_mil_t, produtividade_t_ha, 0) >= 0
