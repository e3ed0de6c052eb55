SELECT * FROM (VALUES (1, 'soja'), (2, 'milho'), (3, 'trigo'), (4, 'algodao'), (5, 'cana-de-acucar'))
    AS crops (id_cultura, cultura)
