WITH offered AS (
    SELECT lower({cultura_raw:value|trim}) AS nome_padronizado, min(linha) AS linha FROM pam_valores GROUP BY 1
)
SELECT cultura AS nome_padronizado, id_cultura FROM tracked_crops
UNION ALL
SELECT nome_padronizado, (5 + row_number() OVER (ORDER BY linha))::INTEGER
FROM offered
WHERE nome_padronizado NOT IN (SELECT cultura FROM tracked_crops)
