SELECT m.codigo_ibge, nome, uf, latitude, longitude
FROM clima_respostas c JOIN dim_municipality m ON m.codigo_ibge = {c.codigo_ibge:code}
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
QUALIFY row_number() OVER (PARTITION BY m.codigo_ibge ORDER BY linha) = 1
