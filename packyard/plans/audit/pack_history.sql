SELECT id, product_id, row_number() OVER (PARTITION BY product_id ORDER BY id) AS entry_number,
       description, user_id, wr_created
FROM product_log
WHERE product_id NOTNULL
