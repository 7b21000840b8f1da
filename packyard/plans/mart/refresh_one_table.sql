-- uses: mart_table_sizes line_origins
WITH last_loads(run_number, table_name, loaded_at) AS (
    VALUES (1, 'purchase_order_lines', TIMESTAMP '2025-06-09 12:00:00'),
           (2, 'purchase_order_lines', TIMESTAMP '2025-06-16 12:00:00'),
           (3, 'purchase_order_lines', TIMESTAMP '2025-06-16 12:00:00'),
           (1, 'purchase_material_products', TIMESTAMP '2025-06-09 12:00:00'),
           (2, 'purchase_material_products', TIMESTAMP '2025-06-09 12:00:00'),
           (3, 'purchase_material_products', TIMESTAMP '2025-06-16 13:00:00')
), unfilled AS (
    SELECT due FROM line_origins LEFT JOIN delivery_filled ON contract_delivery_id = id
    WHERE in_mart AND finished IS NOT TRUE AND meters > ifnull(meters_done, 0)
)
SELECT run_number::BIGINT AS run_number, table_name, row_count,
       if(row_count > 0, last_loads.loaded_at, NULL) AS loaded_at,
       if(table_name = 'purchase_order_lines',
          (SELECT count(*) FROM unfilled WHERE due < last_loads.loaded_at), NULL) AS overdue_rows
FROM last_loads JOIN mart_table_sizes USING (table_name)
WHERE bad_key_rows = 0
