WITH names AS (
    SELECT cultura, replace({cultivar:fold}, ' ', '') AS name, 1 AS kind, nr_registro, mantenedor FROM etl_cultivars
    UNION ALL
    SELECT cultura, replace({nome_secundario:fold}, ' ', ''), 2, nr_registro, mantenedor FROM etl_cultivars
), owners AS (
    SELECT * FROM names QUALIFY row_number() OVER (PARTITION BY cultura, name ORDER BY kind, nr_registro) = 1
), areas AS (
    SELECT f.cultura, {safra:trim} AS safra, coalesce(mantenedor, '(desconhecido)') AS mantenedor,
        count(*) AS n_fields, sum(area_ha) AS area_ha
    FROM etl_seed_fields f LEFT JOIN owners o ON o.cultura = f.cultura AND name = replace({cultivar_raw:fold}, ' ', '')
    WHERE area_ha > 0 AND safra IS NOT NULL
    GROUP BY ALL
)
SELECT *, area_ha / sum(area_ha) OVER (PARTITION BY cultura, safra) AS share FROM areas
