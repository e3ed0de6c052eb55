SELECT feed, cultura, uf, cod_municipio_ibge, codigo_ibge, ano, mes, semana, data_referencia,
    nivel_comercializacao, valor_kg
FROM loaded_prices
WHERE feed LIKE '%semanal'
