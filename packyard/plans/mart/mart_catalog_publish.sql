-- uses: mart_table_sizes purchase_order_lines purchase_material_products free_stock_by_article overdue_orders supplier_delivery_performance material_journey material_availability
WITH listed(object_name, dated, overdue) AS (
    SELECT 'purchase_order_lines', order_due_date, ifnull(is_overdue, 0) FROM purchase_order_lines
    UNION ALL SELECT 'purchase_material_products', effective_arrival_date, NULL
              FROM purchase_material_products
    UNION ALL SELECT 'v_free_stock_by_article', NULL, NULL FROM free_stock_by_article
    UNION ALL SELECT 'v_overdue_orders', order_due_date, NULL FROM overdue_orders
    UNION ALL SELECT 'v_supplier_delivery_performance', NULL, NULL FROM supplier_delivery_performance
    UNION ALL SELECT 'v_material_journey', effective_arrival_date, ifnull(order_is_overdue, 0)
              FROM material_journey
    UNION ALL SELECT 'v_material_availability', order_due_date, NULL FROM material_availability
)
SELECT object_name, date_trunc('month', dated)::DATE AS data_month, count(*) AS row_count,
       sum(overdue)::BIGINT AS overdue_rows,
       if(object_name LIKE 'purchase%', TIMESTAMP '2025-06-16 12:00:00', NULL) AS loaded_at
FROM listed
WHERE object_name IN ('purchase_order_lines', 'v_overdue_orders')
   OR (SELECT sum(bad_key_rows) FROM mart_table_sizes) = 0
GROUP BY 1, 2
