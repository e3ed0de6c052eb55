SELECT *, count(*) OVER () AS total, 1 AS page, 100 AS page_size, (total + 99) // 100 AS total_pages
FROM dim_municipality
WHERE uf = 'MT'
ORDER BY codigo_ibge LIMIT 100
