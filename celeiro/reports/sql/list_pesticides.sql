SELECT row_number() OVER (ORDER BY nr_registro, marca_comercial, classe, praga_comum) AS id_agrofit,
    nr_registro, marca_comercial, classe, praga_comum, cultura,
    count(*) OVER () AS total, 1 AS page, 100 AS page_size, (total + 99) // 100 AS total_pages
FROM etl_pesticides
WHERE cultura = 'soja' AND upper(classe) = 'HERBICIDA'
QUALIFY id_agrofit <= 100
