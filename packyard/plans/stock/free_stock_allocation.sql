-- uses: pack_facts line_origins
WITH supply AS (
    SELECT pack.id AS product_id, goods.species_id, goods.height, goods.width,
           row_number() OVER (PARTITION BY goods.species_id, goods.height, goods.width
                              ORDER BY wr_created NULLS LAST, pack.id) AS turn
    FROM pack_facts pack JOIN line_origins origin ON origin.id = purchase_contract_row_id
    WHERE status = 'vaba'
), needs AS (
    SELECT id, due, goods.species_id, goods.height, goods.width,
           packs - (SELECT count(*) FROM product WHERE contract_delivery_id = origin.id) AS need
    FROM line_origins origin
    WHERE NOT purchase AND finished IS NOT TRUE AND archived IS NOT TRUE
), demand AS (
    SELECT *, sum(need) OVER (PARTITION BY species_id, height, width
                              ORDER BY due NULLS LAST, id) - need AS ahead
    FROM needs WHERE need > 0
)
SELECT product_id, id AS sales_line_id, due AS sales_due, (turn - ahead)::BIGINT AS pack_position
FROM supply JOIN demand USING (species_id, height, width)
WHERE turn - ahead BETWEEN 1 AND need
