-- uses: pack_facts
SELECT supplier_id, date_trunc('month', arrived)::DATE AS arrival_month,
       count(DISTINCT id) AS packs, count(DISTINCT purchase_waybill_id) AS waybills,
       ifnull(sum(volume_purchase), 0)::DOUBLE AS volume_m3,
       ifnull(sum(volume_purchase::DECIMAL(20, 6) * price_m3), 0)::DOUBLE AS accrued_value,
       ifnull(sum(volume_purchase) FILTER (price_m3 ISNULL), 0)::DOUBLE AS unpriced_m3
FROM pack_facts JOIN product_piece ON product_id = id
WHERE invoice_id ISNULL AND arrived NOTNULL
GROUP BY ALL
