SELECT cultura, coalesce(periodo_plantio, 'TOTAL') AS periodo_plantio, sum(n_rows)::BIGINT AS n_rows,
    count(DISTINCT codigo_ibge) AS n_municipios
FROM period_risks r
WHERE risk > 0
GROUP BY cultura, ROLLUP (r.periodo_plantio)
