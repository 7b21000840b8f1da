WITH links(table_name, column_name, target) AS (
    VALUES ('trade_contract', 'account_id_supplier', 'account'),
           ('trade_contract', 'account_id', 'account'),
           ('contract_goods', 'contract_id', 'contract'),
           ('contract_delivery', 'contract_goods_id', 'goods'),
           ('delivery_filled', 'contract_delivery_id', 'line'),
           ('goods_invoice', 'contract_goods_id', 'goods'),
           ('product_piece', 'product_id', 'pack'),
           ('product', 'purchase_contract_row_id', 'line'),
           ('product', 'contract_delivery_id', 'line'),
           ('product', 'purchase_waybill_id', 'waybill'),
           ('product', 'contract_id', 'contract'),
           ('product', 'processing_work_id_in', 'job'),
           ('product', 'processing_work_id_out', 'job'),
           ('product', 'account_id_stock', 'account')
), existing(target, id) AS (
    SELECT 'account', id FROM trade_account UNION ALL SELECT 'contract', id FROM trade_contract
    UNION ALL SELECT 'goods', id FROM contract_goods UNION ALL SELECT 'pack', id FROM product
    UNION ALL SELECT 'line', id FROM contract_delivery
    UNION ALL SELECT 'waybill', id FROM purchase_waybill
    UNION ALL SELECT 'job', id FROM processing_work
), all_rows AS (
    SELECT 'trade_contract' AS table_name, COLUMNS('_id') FROM trade_contract
    UNION ALL BY NAME SELECT 'contract_goods' AS table_name, COLUMNS('_id') FROM contract_goods
    UNION ALL BY NAME SELECT 'contract_delivery' table_name, COLUMNS('_id') FROM contract_delivery
    UNION ALL BY NAME SELECT 'delivery_filled' AS table_name, COLUMNS('_id') FROM delivery_filled
    UNION ALL BY NAME SELECT 'goods_invoice' AS table_name, COLUMNS('_id') FROM goods_invoice
    UNION ALL BY NAME SELECT 'product_piece' AS table_name, COLUMNS('_id') FROM product_piece
    UNION ALL BY NAME SELECT 'product' AS table_name, COLUMNS('_id') FROM product
), cells AS (
    SELECT *, 1 AS one
    FROM all_rows UNPIVOT INCLUDE NULLS (named FOR column_name IN (COLUMNS('_id')))
)
SELECT table_name, column_name, count(one) AS total_rows, count(one) - count(named) AS null_rows,
       count(named) - count(id) AS broken_rows,
       count(DISTINCT named) - count(DISTINCT id) AS broken_ids
FROM links
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN existing ON existing.target = links.target AND id = named
GROUP BY ALL
