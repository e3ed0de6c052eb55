WITH dry AS (
    SELECT *, coalesce(lag(data) OVER (PARTITION BY codigo_ibge ORDER BY data) <> data - 1, true) AS opens
    FROM etl_weather WHERE precipitacao_total_mm < 1
), spells AS (
    SELECT *, count_if(opens) OVER (PARTITION BY codigo_ibge ORDER BY data) AS spell FROM dry
)
SELECT codigo_ibge, min(data) AS first_day, max(data) AS last_day, count(*)::INTEGER AS n_days,
    max(temp_max_c) AS peak_temp_c
FROM spells
GROUP BY codigo_ibge, spell
HAVING count(*) >= 15
