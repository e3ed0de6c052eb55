WITH halves AS (
    SELECT *, split_part(names, '/', 1) AS head, regexp_extract(names, '(?s)/(.*)', 1) AS tail FROM registry_rows
)
SELECT min(linha) AS linha, {head:trim|unquote|trim} AS cultivar, {tail:trim|unquote|trim|filled} AS nome_secundario,
    nome_comum, {nome_comum:fold} AS cultura, nome_cientifico, grupo_especie, situacao, nr_formulario, nr_registro,
    data_reg, data_val, year(data_reg)::INTEGER AS ano, mantenedor,
    CASE WHEN mantenedor IS NULL THEN 'Nulo'
        WHEN regexp_matches(
            upper(mantenedor), 'EMBRAPA|UNIVERSIDADE|INSTITUTO|EPAGRI|PESAGRO|IAPAR|SECRETARIA|FACULDADE'
        ) THEN 'Público'
        ELSE 'Privado' END AS setor
FROM halves
GROUP BY ALL
