WITH names AS (
    SELECT unnest([
        'sidra', 'zarc', 'conab_producao', 'conab_precos', 'agrofit', 'cultivares', 'fertilizantes',
        'sigef_producao', 'sigef_reserva', 'open_meteo', 'ndvi'
    ]) AS data_contract
)
SELECT data_contract, count(DISTINCT row_id) AS bad_rows, count(row_id) = 0 AS passed
FROM names LEFT JOIN violations USING (data_contract)
GROUP BY data_contract
