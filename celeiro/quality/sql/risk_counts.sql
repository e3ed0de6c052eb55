SELECT cultura, codigo_ibge, risco_climatico, count(*) AS n_rows, count(DISTINCT periodo_plantio)::INTEGER AS n_periods
FROM etl_climate_risk
GROUP BY ALL
