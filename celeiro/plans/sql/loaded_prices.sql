WITH matched AS (SELECT * REPLACE ({cultura:fold|crop} AS cultura) FROM price_rows)
SELECT matched.*, codigo_ibge
FROM matched LEFT JOIN dim_municipality ON codigo_ibge = left(cod_municipio_ibge, 7)
WHERE cultura IS NOT NULL AND ano > 1900 AND coalesce(valor_kg, 0) >= 0
