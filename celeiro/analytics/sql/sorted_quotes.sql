SELECT cultura, nivel_comercializacao, ano, list(valor_kg ORDER BY valor_kg) AS prices
FROM loaded_prices
WHERE feed LIKE 'precos_mun%' AND valor_kg > 0 AND nivel_comercializacao IS NOT NULL
GROUP BY ALL
