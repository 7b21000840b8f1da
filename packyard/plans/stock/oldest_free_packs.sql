-- uses: pack_facts
SELECT id AS product_id, species_id, grade_id, height_purchase::DOUBLE AS height_purchase,
       width_purchase::DOUBLE AS width_purchase, ifnull(arrived, wr_created) AS in_stock_since,
       DATE '2025-06-16' - in_stock_since::DATE AS days_in_stock,
       row_number() OVER (same_size ORDER BY in_stock_since, id) AS age_rank,
       count(*) OVER same_size AS group_packs
FROM pack_facts
WHERE bought AND status = 'vaba' AND in_stock_since NOTNULL
WINDOW same_size AS (PARTITION BY species_id, grade_id, height_purchase, width_purchase)
QUALIFY age_rank <= 5
