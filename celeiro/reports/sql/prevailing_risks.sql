SELECT codigo_ibge, cultura, risco_climatico AS risco_zarc_predominante
FROM etl_climate_risk
GROUP BY codigo_ibge, cultura, risco_climatico
QUALIFY row_number() OVER (PARTITION BY codigo_ibge, cultura ORDER BY count(*) DESC, risco_climatico) = 1
