SELECT codigo_ibge, cultura, ano, nome AS municipio, uf, area_plantada_ha, qtde_produzida_ton,
    risco_zarc_predominante, temp_media_c, umidade_media, precipitacao_anual_mm,
    CASE WHEN qtde_produzida_ton IS NULL THEN NULL WHEN area_plantada_ha <= 0 THEN true
        ELSE qtde_produzida_ton / area_plantada_ha < 1 END AS ocorreu_quebra_safra
FROM etl_pam
JOIN dim_municipality USING (codigo_ibge)
LEFT JOIN prevailing_risks USING (codigo_ibge, cultura)
LEFT JOIN climate_summaries USING (codigo_ibge, ano)
