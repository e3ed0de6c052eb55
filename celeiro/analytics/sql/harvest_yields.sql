SELECT *, CASE WHEN area_plantada_ha > 0 THEN qtde_produzida_ton / area_plantada_ha END AS yield_t_ha
FROM etl_pam JOIN dim_municipality USING (codigo_ibge)
