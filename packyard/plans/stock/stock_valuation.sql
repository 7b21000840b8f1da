-- uses: pack_facts
SELECT (3 - grouping(status) - grouping(account_id_stock) - grouping(name))::BIGINT AS depth,
       status AS material_status, account_id_stock AS stock_account_id, name AS species_name,
       count(DISTINCT product_id) AS packs, ifnull(sum(volume_purchase), 0)::DOUBLE AS volume_m3,
       ifnull(sum(volume_purchase::DECIMAL(20, 6) * price_m3), 0)::DOUBLE AS purchase_value,
       ifnull(sum(volume_purchase) FILTER (price_m3 ISNULL), 0)::DOUBLE AS unpriced_m3
FROM pack_facts pack
JOIN product_piece ON product_id = pack.id
LEFT JOIN code_list ON kind = 'species' AND code_list.id = species_id
WHERE bought
GROUP BY ROLLUP (status, account_id_stock, name)
HAVING count(*) > 0
