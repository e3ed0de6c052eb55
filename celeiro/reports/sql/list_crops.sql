SELECT id_cultura, nome_padronizado, count(*) OVER () AS total, 1 AS page, 10 AS page_size,
    (total + 9) // 10 AS total_pages
FROM dim_crop
ORDER BY id_cultura LIMIT 10
