WITH harvests AS (
    SELECT cultura, m.uf, data_colheita, sum(producao_bruta_t) AS producao_t
    FROM etl_seed_fields JOIN dim_municipality m USING (codigo_ibge)
    WHERE data_colheita IS NOT NULL AND producao_bruta_t > 0 GROUP BY ALL
), weeks AS (
    SELECT cultura, upper(uf) AS uf, week_start AS price_week, avg(valor_kg) AS preco_kg
    FROM dated_weekly_quotes WHERE upper(nivel_comercializacao) = 'PRODUTOR' GROUP BY ALL
)
SELECT h.*, price_week, preco_kg, producao_t * 1000 * preco_kg AS valor_reais
FROM harvests h ASOF LEFT JOIN weeks w ON w.cultura = h.cultura AND w.uf = h.uf AND data_colheita >= price_week
