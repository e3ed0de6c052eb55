WITH safe AS (
    SELECT cultura, codigo_ibge, tipo_solo, list(DISTINCT period) AS periods
    FROM period_risks WHERE tipo_solo IS NOT NULL AND risk > 0 AND risk <= 20 GROUP BY ALL
), starts AS (
    SELECT * FROM (SELECT *, unnest(periods) AS first_period FROM safe)
    WHERE NOT list_contains(periods, (first_period + 34) % 36 + 1) OR (len(periods) = 36 AND first_period = 1)
), measured AS (
    SELECT *, coalesce(
        list_min([step FOR step IN range(36) IF NOT list_contains(periods, (first_period + step - 1) % 36 + 1)]), 36
    )::INTEGER AS n_periods
    FROM starts
)
SELECT cultura, codigo_ibge, tipo_solo, first_period, (first_period + n_periods - 2) % 36 + 1 AS last_period, n_periods
FROM measured
