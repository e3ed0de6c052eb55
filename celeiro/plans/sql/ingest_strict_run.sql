WITH sources AS (
    SELECT source, sum(quarantined_rows)::BIGINT AS bad_rows, sum(stored_rows)::BIGINT AS loadable
    FROM ingest_all_sources GROUP BY source
)
SELECT source, if(bad_rows > 0, 'failure', 'success') AS status, bad_rows, if(bad_rows > 0, 0, loadable) AS stored_rows,
    bad_rows = 0 AND loadable = 0 AS zero_row_warning,
    CASE WHEN max(bad_rows) OVER () = 0 THEN 'SUCCESS' WHEN min(bad_rows) OVER () > 0 THEN 'FAILURE'
        ELSE 'PARTIAL_FAILURE' END AS run_status
FROM sources
