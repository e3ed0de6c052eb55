SELECT cultura, upper(uf) AS uf, ano, mes,
    avg(valor_kg) FILTER (upper(nivel_comercializacao) = 'PRODUTOR') AS preco_produtor,
    avg(valor_kg) FILTER (upper(nivel_comercializacao) = 'ATACADO') AS preco_atacado,
    avg(valor_kg) FILTER (upper(nivel_comercializacao) = 'VAREJO') AS preco_varejo,
    preco_atacado / preco_produtor AS razao_atacado, preco_varejo / preco_produtor AS razao_varejo
FROM etl_prices_monthly
WHERE feed = 'precos_mun_mensal' AND valor_kg > 0 AND uf IS NOT NULL AND mes BETWEEN 1 AND 12
    AND upper(nivel_comercializacao) IN ('PRODUTOR', 'ATACADO', 'VAREJO')
GROUP BY 1, 2, 3, 4
