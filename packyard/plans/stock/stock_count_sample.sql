SELECT id AS product_id, number1 AS product_label, account_id_stock AS stock_account_id,
       count(*) OVER warehouse AS warehouse_packs,
       ceil(warehouse_packs / 50)::BIGINT AS sample_size,
       row_number() OVER (warehouse ORDER BY sha256('2025-06-16:' || id)) AS draw_number
FROM product
WHERE wrote_off IS NOT TRUE AND actual_used ISNULL AND shipment_id ISNULL
WINDOW warehouse AS (PARTITION BY account_id_stock)
QUALIFY draw_number <= sample_size
