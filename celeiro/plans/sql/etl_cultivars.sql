WITH firsts AS (
    SELECT * FROM clean_cultivar_registry
    WHERE cultivar IS NOT NULL AND cultura IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nr_registro ORDER BY linha) = 1
), matched AS (
    SELECT nr_registro, {cultura:fold|crop} AS cultura, mantenedor, cultivar, nome_secundario, situacao,
        nr_formulario, data_reg, data_val
    FROM firsts
)
SELECT * FROM matched WHERE cultura IS NOT NULL
