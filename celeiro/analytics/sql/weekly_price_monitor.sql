WITH weeks AS (
    SELECT cultura, codigo_ibge, nivel_comercializacao, week_start, count(*) AS n_quotes, avg(valor_kg) AS preco
    FROM dated_weekly_quotes WHERE codigo_ibge IS NOT NULL AND nivel_comercializacao IS NOT NULL GROUP BY ALL
)
SELECT w.*, max(w.preco / e.preco) FILTER (e.week_start = w.week_start - 7) AS ratio_to_last_week,
    avg(e.preco) AS mean_4_weeks
FROM weeks w JOIN weeks e USING (cultura, codigo_ibge, nivel_comercializacao)
WHERE w.week_start - e.week_start BETWEEN 0 AND 21
GROUP BY ALL
