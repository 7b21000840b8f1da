SELECT 'product' AS table_name, id AS product_id, NULL::DOUBLE AS piece_length,
       lower(field) AS column_name, m3::DOUBLE AS volume_m3
FROM (UNPIVOT product ON COLUMNS('(?i)vol') INTO NAME field VALUE m3)
UNION ALL
SELECT 'product_piece', product_id, length, lower(field), m3
FROM (UNPIVOT product_piece ON COLUMNS('(?i)vol') INTO NAME field VALUE m3)
