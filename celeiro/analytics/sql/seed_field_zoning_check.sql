WITH fields AS (
    SELECT *, 3 * (month(data_plantio) - 1) + least((day(data_plantio) + 9) // 10, 3) AS period FROM etl_seed_fields
), zoned AS (
    SELECT DISTINCT cultura, codigo_ibge, true AS is_zoned FROM period_risks
), advice AS (
    SELECT cultura, codigo_ibge, period, min(risk) AS risk FROM period_risks WHERE risk > 0 GROUP BY ALL
)
SELECT cultura, codigo_ibge,
    CASE WHEN data_plantio IS NULL THEN 'undated' WHEN is_zoned IS NULL THEN 'unzoned' WHEN risk IS NULL THEN 'outside'
        WHEN risk <= 20 THEN 'low_risk' ELSE 'higher_risk' END AS verdict,
    count(*) AS n_fields, sum(area_ha) AS area_ha
FROM fields LEFT JOIN zoned USING (cultura, codigo_ibge) LEFT JOIN advice USING (cultura, codigo_ibge, period)
GROUP BY ALL
