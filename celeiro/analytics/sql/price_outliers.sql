SELECT cultura, uf, nivel_comercializacao, ano, mes, codigo_ibge, valor_kg, median(valor_kg) OVER peers AS mediana_kg
FROM etl_prices_monthly
WHERE feed = 'precos_mun_mensal' AND valor_kg > 0 AND uf IS NOT NULL AND nivel_comercializacao IS NOT NULL
WINDOW peers AS (PARTITION BY cultura, uf, nivel_comercializacao, ano)
QUALIFY count(*) OVER peers >= 5
    AND ({valor_kg:exact} > {2 * mediana_kg:exact} OR {2 * valor_kg:exact} < {mediana_kg:exact})
