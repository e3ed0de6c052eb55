SELECT m.codigo_ibge, ano, ndvi_max_safra, ndvi_mean_safra
FROM vegetation_rows v JOIN dim_municipality m ON m.codigo_ibge = {v.codigo_ibge:code}
WHERE ano > 1900 AND greatest(abs(ndvi_max_safra), abs(ndvi_mean_safra), 0) <= 1
QUALIFY row_number() OVER (PARTITION BY m.codigo_ibge, ano ORDER BY linha) = 1
