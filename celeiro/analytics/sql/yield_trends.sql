SELECT cultura, codigo_ibge, count(*)::INTEGER AS n_years, min(ano) AS first_year, max(ano) AS last_year,
    avg(yield_t_ha) AS mean_yield,
    regr_intercept(yield_t_ha, ano) + regr_slope(yield_t_ha, ano) * min(ano) AS trend_first,
    regr_intercept(yield_t_ha, ano) + regr_slope(yield_t_ha, ano) * (max(ano) + 1.0) AS trend_next
FROM harvest_yields
WHERE yield_t_ha IS NOT NULL
GROUP BY cultura, codigo_ibge
HAVING count(*) >= 5
