SELECT row_number() OVER (ORDER BY municipio, nr_registro_estabelecimento) AS id_fertilizante,
    uf, municipio, nr_registro_estabelecimento, razao_social, area_atuacao, atividade,
    count(*) OVER () AS total, 1 AS page, 20 AS page_size, (total + 19) // 20 AS total_pages
FROM etl_fertiliser_sites
WHERE uf = 'MT' AND upper(atividade) = 'PRODUTOR'
QUALIFY id_fertilizante <= 20
