WITH positions AS (
    SELECT linha, codigo_ibge, consultado_em, len(daily.time) AS n_days,
        generate_subscripts(daily.time, 1) AS posicao, unnest(daily.time) AS day_text,
        unnest(daily.precipitation_sum) AS rain, unnest(daily.temperature_2m_max) AS high,
        unnest(daily.temperature_2m_min) AS low, unnest(daily.temperature_2m_mean) AS mean
    FROM clima_respostas
)
SELECT linha, posicao::INTEGER AS posicao, {codigo_ibge:value} AS codigo_ibge, consultado_em, {day_text:date} AS data,
    {rain:finite} AS precipitacao_total_mm, {high:finite} AS temp_max_c, {low:finite} AS temp_min_c,
    {mean:finite} AS temp_media_c
FROM positions
WHERE posicao <= n_days
