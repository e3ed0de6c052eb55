WITH RECURSIVE producers AS (
    SELECT cultura, codigo_ibge, qtde_produzida_ton
    FROM etl_pam JOIN attach_coordinates USING (codigo_ibge) WHERE ano = 2024 AND qtde_produzida_ton > 0
), steps AS (
    SELECT cultura, here, there FROM distances JOIN producers ON codigo_ibge = there WHERE km <= 30
), reached AS (
    SELECT cultura, codigo_ibge, codigo_ibge AS here FROM producers
    UNION
    SELECT cultura, codigo_ibge, there FROM reached JOIN steps USING (cultura, here)
), belts AS (
    SELECT cultura, codigo_ibge, min(here) AS belt FROM reached GROUP BY ALL
)
SELECT cultura, codigo_ibge, belt, count(*) OVER members AS belt_size, sum(qtde_produzida_ton) OVER members AS belt_ton
FROM producers JOIN belts USING (cultura, codigo_ibge)
WINDOW members AS (PARTITION BY cultura, belt)
