-- uses: line_origins pack_facts
-- The rows of each mart table, and how many of them break its key. A building block.
SELECT 'purchase_order_lines' AS table_name, count(*) AS row_count, 63::BIGINT AS column_count,
       0::BIGINT AS bad_key_rows
FROM line_origins WHERE in_mart
UNION ALL
SELECT 'purchase_material_products', count(*), 66, count(*) FILTER (length ISNULL OR alike > 1)
FROM (
    SELECT length, count(*) OVER (PARTITION BY id, trunc(length)) AS alike
    FROM pack_facts JOIN product_piece ON product_id = id WHERE bought
)
