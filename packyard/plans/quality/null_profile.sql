WITH cells AS (
    SELECT 'product_log' AS table_name, * FROM (
        UNPIVOT (SELECT COLUMNS(['id', 'product_id', 'description', 'user_id', 'wr_created']) ISNULL
                 FROM product_log)
        ON COLUMNS(*) INTO NAME column_name VALUE is_null)
    UNION ALL
    SELECT 'processing_work', * FROM (
        UNPIVOT (SELECT COLUMNS(* EXCLUDE (work_status_id, archived)) ISNULL FROM processing_work)
        ON COLUMNS(*) INTO NAME column_name VALUE is_null)
)
SELECT table_name, column_name, count(*) AS total_rows, count(*) FILTER (is_null) AS null_count,
       ((2000 * null_count + total_rows) // (2 * total_rows)) / 10 AS null_pct
FROM cells
GROUP BY table_name, column_name
