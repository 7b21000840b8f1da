SELECT product_id, length::DOUBLE AS main_length, volume_purchase::DOUBLE AS main_volume_m3,
       count(*) OVER (PARTITION BY product_id) AS piece_rows
FROM product_piece
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id ORDER BY volume_purchase DESC NULLS LAST, length DESC NULLS LAST)
