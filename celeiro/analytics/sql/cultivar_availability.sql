SELECT cultura, coalesce(setor, 'Nulo') AS setor, years.ano::INTEGER AS ano, count(*) AS n_available,
    count(*) FILTER (year(data_reg) = years.ano) AS n_new, count(*) FILTER (year(data_val) = years.ano) AS n_expiring,
    count(DISTINCT mantenedor) AS n_maintainers
FROM etl_cultivars
LEFT JOIN dim_maintainer ON nome = mantenedor
JOIN range(1998, 2025) AS years (ano) ON years.ano BETWEEN year(data_reg) AND coalesce(year(data_val), 9999)
WHERE data_val IS NULL OR data_val >= data_reg
GROUP BY ALL
