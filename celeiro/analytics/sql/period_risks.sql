SELECT cultura, codigo_ibge, tipo_solo, periodo_plantio, substr(periodo_plantio, 4)::INTEGER AS period,
    {replace(risco_climatico, '%', ''):number} AS risk, count(*) AS n_rows
FROM etl_climate_risk
GROUP BY cultura, codigo_ibge, tipo_solo, periodo_plantio, risco_climatico
