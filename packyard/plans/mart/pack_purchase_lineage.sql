-- uses: line_origins
SELECT pack.id product_id, origin.id order_line_id, delivery_number::BIGINT order_line_number,
       due order_due_date, meters::DOUBLE order_meters, finished order_finished,
       price_m3::DOUBLE price_m3, deal.id purchase_contract_id,
       contract_number purchase_contract_number, deal.order_number purchase_order_number,
       deal.sentdate purchase_contract_date, deal.archived purchase_contract_archived,
       supplier_id, supplier_name, goods.height::DOUBLE spec_height, goods.width::DOUBLE spec_width,
       coalesce(goods.length_min, goods.length)::DOUBLE spec_length_min,
       goods.length::DOUBLE spec_length
FROM product pack LEFT JOIN line_origins origin ON origin.id = purchase_contract_row_id
WHERE coalesce(purchase_contract_row_id, purchase_waybill_id) NOTNULL
