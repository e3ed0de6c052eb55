WITH offers AS (
    SELECT 0 AS precedence, id_municipio AS linha, codigo_ibge, nome, uf, 'ibge' AS origem FROM dim_municipality
    UNION ALL
    SELECT 1, linha, {d1c:code},
        CASE WHEN regexp_matches(d1n, ' - [A-Z][A-Z]$') THEN left(d1n, -5) ELSE {d1n:value} END,
        CASE WHEN regexp_matches(d1n, ' - [A-Z][A-Z]$') THEN right(d1n, 2) END, 'pam'
    FROM pam_valores WHERE regexp_matches({d1c:trim}, '^[0-9]')
    UNION ALL
    SELECT 2, linha, {geocodigo:code}, {municipio:value}, {uf:value}, 'zarc'
    FROM zarc_riscos WHERE {geocodigo:value} IS NOT NULL
), firsts AS (
    SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY codigo_ibge ORDER BY precedence, linha) = 1
)
SELECT codigo_ibge, (row_number() OVER (ORDER BY precedence, linha))::INTEGER AS id_municipio, nome, uf, origem
FROM firsts
