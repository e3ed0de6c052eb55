SELECT cultura, ano, (row_number() OVER ranked)::INTEGER AS posicao, codigo_ibge, nome AS municipio, uf,
    qtde_produzida_ton, qtde_produzida_ton / sum(qtde_produzida_ton) OVER nation AS share,
    sum(qtde_produzida_ton) OVER ranked / sum(qtde_produzida_ton) OVER nation AS cumulative_share
FROM harvest_yields
WHERE qtde_produzida_ton > 0
WINDOW nation AS (PARTITION BY cultura, ano),
    ranked AS (PARTITION BY cultura, ano ORDER BY qtde_produzida_ton DESC, codigo_ibge)
QUALIFY posicao <= 10
