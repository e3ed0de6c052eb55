WITH fitted AS (
    SELECT cultura, uf, count(*) AS n_pairs, corr(yield_t_ha, ndvi_mean_safra) AS correlation,
        regr_slope(yield_t_ha, ndvi_mean_safra) AS slope,
        count(DISTINCT yield_t_ha) > 1 AND count(DISTINCT ndvi_mean_safra) > 1 AS varies
    FROM harvest_yields JOIN etl_ndvi USING (codigo_ibge, ano)
    WHERE yield_t_ha IS NOT NULL AND ndvi_mean_safra IS NOT NULL
    GROUP BY cultura, uf
)
SELECT cultura, uf, n_pairs, if(varies, correlation, NULL) AS correlation, if(varies, slope, NULL) AS slope
FROM fitted
WHERE n_pairs >= 5
