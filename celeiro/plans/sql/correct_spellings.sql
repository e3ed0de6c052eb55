SELECT nome_original, nome_comum, nome_comum <> nome_original AS corrected, count(*) AS n_rows
FROM registry_rows
WHERE nome_original IS NOT NULL
GROUP BY ALL
