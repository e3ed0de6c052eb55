WITH flags AS (
    SELECT y.codigo_ibge, y.ano, {y.rain_mm:exact} < {0.8 * avg(o.rain_mm):exact} AS drought,
        y.frost_days >= avg(o.frost_days) + 3 AS frost
    FROM yearly_weather y JOIN yearly_weather o ON o.codigo_ibge = y.codigo_ibge AND o.ano <> y.ano
    WHERE y.observed_days >= 330 AND o.observed_days >= 330
    GROUP BY y.codigo_ibge, y.ano, y.rain_mm, y.frost_days
)
SELECT cultura, codigo_ibge, ano, (usual_yield_t_ha - yield_t_ha) * area_plantada_ha AS lost_ton, drought, frost
FROM crop_year_panel LEFT JOIN flags USING (codigo_ibge, ano)
WHERE usual_yield_t_ha > 0 AND {yield_t_ha:exact} < {0.8 * usual_yield_t_ha:exact}
