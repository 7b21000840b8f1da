-- uses: line_origins
-- Every pack with its status, supplier, customer, arrival and lateness. A building block.
SELECT pack.*,
       coalesce(pack.purchase_contract_row_id, pack.purchase_waybill_id) IS NOT NULL AS bought,
       EXISTS (FROM product_piece WHERE product_id = pack.id) AS measured,
       coalesce(
           if(pack.wrote_off, 'maha_kantud', NULL),
           if(pack.actual_used NOTNULL, 'tarbitud', NULL),
           if(pack.shipment_id NOTNULL, 'ekspedeeritud', NULL),
           if(pack.bron OR pack.contract_id NOTNULL OR pack.contract_delivery_id NOTNULL,
              'reserveeritud', NULL),
           if(pack.processing_work_id_in NOTNULL, 'tootmises', NULL),
           if(pack.account_id_stock <> 1, 'ekspedeeritud', 'vaba')) AS status,
       origin.supplier_id, origin.supplier_name, origin.price_m3,
       buyer.id AS customer_id, buyer.name AS customer_name,
       coalesce(note.arrival_date, note.sentdate) AS arrived,
       arrived::DATE - origin.due::DATE AS lateness
FROM product pack
LEFT JOIN line_origins origin ON origin.id = pack.purchase_contract_row_id
LEFT JOIN purchase_waybill note ON note.id = pack.purchase_waybill_id
LEFT JOIN trade_contract sale ON sale.id = pack.contract_id
LEFT JOIN trade_account buyer ON buyer.id = sale.account_id
