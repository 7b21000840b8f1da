-- uses: mart_table_sizes free_stock_by_article overdue_orders supplier_delivery_performance material_journey material_availability
SELECT table_name AS object_name, 'table' AS object_kind, row_count,
       column_count + 1 AS column_count, bad_key_rows
FROM mart_table_sizes
UNION ALL SELECT 'v_free_stock_by_article', 'view', count(*), 13, NULL FROM free_stock_by_article
UNION ALL SELECT 'v_overdue_orders', 'view', count(*), 16, NULL FROM overdue_orders
UNION ALL SELECT 'v_supplier_delivery_performance', 'view', count(*), 8, NULL
          FROM supplier_delivery_performance
UNION ALL SELECT 'v_material_journey', 'view', count(*), 25, NULL FROM material_journey
UNION ALL SELECT 'v_material_availability', 'view', count(*), 19, NULL FROM material_availability
