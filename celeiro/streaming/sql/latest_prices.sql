SELECT cultura, codigo_ibge, nivel_comercializacao, week_start, valor_kg
FROM dated_weekly_quotes
WHERE codigo_ibge IS NOT NULL AND nivel_comercializacao IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cultura, codigo_ibge, nivel_comercializacao ORDER BY week_start DESC, recebido_em DESC, valor_kg DESC
) = 1
