SELECT data_contract, column_name, if(failure_value IS NULL, 'not_null', 'range') AS rule, failure_value,
    count(*) AS n_rows
FROM violations
GROUP BY ALL
