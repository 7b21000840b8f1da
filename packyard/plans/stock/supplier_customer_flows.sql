-- uses: pack_facts
WITH flows AS (
    SELECT customer_id, supplier_id, customer_name, supplier_name, count(DISTINCT id) AS packs,
           count(DISTINCT id) FILTER (shipment_id NOTNULL) AS shipped_packs,
           count(DISTINCT contract_id) AS sales_contracts,
           ifnull(sum(volume_purchase), 0) AS volume_m3,
           ifnull(sum(volume_purchase::DECIMAL(20, 6) * price_m3), 0)::DOUBLE AS purchase_value
    FROM pack_facts JOIN product_piece ON product_id = id
    WHERE bought AND customer_id NOTNULL
    GROUP BY ALL
)
SELECT * REPLACE (volume_m3::DOUBLE AS volume_m3),
       volume_m3 / nullif(sum(volume_m3) OVER (PARTITION BY customer_id), 0) AS customer_share
FROM flows
