WITH downloads AS (
    SELECT baixado_em, row_number() OVER (ORDER BY baixado_em) AS n FROM sipeagro_estabelecimentos GROUP BY baixado_em
), records AS (
    SELECT {numero_registro_estabelecimento:value|trim} AS site, baixado_em, n,
        upper({status_do_registro:value|trim}) AS status_registro, upper({unidade_da_federacao:value|trim}) AS uf,
        upper({municipio:value|trim}) AS municipio
    FROM sipeagro_estabelecimentos JOIN downloads USING (baixado_em)
    QUALIFY site IS NOT NULL AND row_number() OVER (PARTITION BY site, n ORDER BY linha) = 1
), runs AS (
    SELECT *, n - row_number() OVER (PARTITION BY site, status_registro, uf, municipio ORDER BY n) AS run FROM records
), versions AS (
    SELECT site, status_registro, uf, municipio, run, min(baixado_em) AS valid_from, max(n) + 1 AS n
    FROM runs GROUP BY ALL
)
SELECT v.site AS nr_registro_estabelecimento, valid_from, d.baixado_em AS valid_to, v.status_registro, v.uf,
    v.municipio, CASE WHEN r.site IS NOT NULL THEN 'changed' WHEN d.n IS NOT NULL THEN 'removed' END AS ended_by
FROM versions v LEFT JOIN downloads d ON d.n = v.n LEFT JOIN records r ON r.site = v.site AND r.n = v.n
