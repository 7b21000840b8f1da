SELECT line.id AS order_line_id,
       ifnull(any_value(packs_done), 0)::BIGINT AS counter_done, count(pack.id) AS actual_done,
       ifnull(any_value(packs_stock), 0)::BIGINT AS counter_stock,
       count(pack.id) FILTER (shipment_id ISNULL AND actual_used ISNULL AND wrote_off IS NOT TRUE)
           AS actual_stock,
       ifnull(any_value(packs_shipped), 0)::BIGINT AS counter_shipped,
       count(shipment_id) AS actual_shipped
FROM contract_delivery line
LEFT JOIN delivery_filled counters ON counters.contract_delivery_id = line.id
LEFT JOIN product pack ON purchase_contract_row_id = line.id
WHERE purchase
GROUP BY line.id
HAVING [counter_done, counter_stock, counter_shipped] <> [actual_done, actual_stock, actual_shipped]
