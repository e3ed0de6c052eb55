WITH occurrences AS (
    SELECT cultura_raw AS label FROM pam_valores
    UNION ALL SELECT nome_cultura FROM zarc_riscos
    UNION ALL SELECT produto FROM conab_safras
    UNION ALL SELECT produto FROM conab_precos
    UNION ALL SELECT cultura FROM agrofit_produtos
    UNION ALL SELECT {nome_comum:undashed} FROM rnc_cultivares
    UNION ALL SELECT especie FROM sigef_campos
    UNION ALL SELECT especie FROM sigef_reservas
), counted AS (
    SELECT label, {label:fold|crop} AS cultura, count(*) AS n_rows
    FROM occurrences WHERE {label:value} IS NOT NULL GROUP BY label
)
SELECT label, cultura, id_cultura, n_rows FROM counted LEFT JOIN tracked_crops USING (cultura)
