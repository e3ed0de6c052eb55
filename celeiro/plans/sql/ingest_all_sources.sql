SELECT table_name, source, raw_rows, count(DISTINCT row_id) AS quarantined_rows, stored_rows,
    stored_rows = 0 AS zero_row_warning
FROM fact_loads LEFT JOIN violations USING (table_name)
GROUP BY ALL
