WITH judged AS (
    SELECT *, cultura IS NULL OR ano <= 1900 OR coalesce(valor_kg, 0) < 0 AS is_bad FROM price_rows
), distinct_rows AS (
    SELECT feed, recebido_em::DATE AS dia, count(DISTINCT (
        {produto:value}, {classificacao_produto:value}, {uf:value}, {nom_municipio:value}, {cod_ibge:value},
        {ano:value}, {mes:value}, {semana:value}, {data_inicial_final_semana:value},
        {dsc_nivel_comercializacao:value}, {valor_produto_kg:value}, recebido_em
    )) AS n_distinct
    FROM conab_precos GROUP BY ALL
)
SELECT j.feed, dia, count(*) AS n_rows, count(*) - n_distinct AS n_repeats, count(*) FILTER (is_bad) AS n_bad,
    count({cultura:fold|crop}) FILTER (NOT is_bad) AS n_loadable
FROM judged j JOIN distinct_rows d ON d.feed = j.feed AND dia = recebido_em::DATE
GROUP BY j.feed, dia, n_distinct
