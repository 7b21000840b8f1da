-- uses: pack_facts
SELECT pack.id product_id, processing_work_id_in processing_work_received,
       processing_step_id_used processing_step_used, job.number::BIGINT work_in_number,
       (SELECT name FROM code_list WHERE kind = 'enum' AND id = work_status_id) work_in_status,
       job.archived work_in_archived, sale.id sales_contract_id,
       concat(sale.number_prefix) || sale.number sales_contract_number,
       sale.order_number sales_order_number, customer_id, customer_name,
       line.id sales_delivery_id, line.due sales_delivery_due,
       line.delivery_number::BIGINT sales_delivery_number, account_id_stock stock_account_id,
       (SELECT name FROM trade_account WHERE id = account_id_stock) stock_name
FROM pack_facts pack
LEFT JOIN processing_work job ON job.id = processing_work_id_in
LEFT JOIN trade_contract sale ON sale.id = pack.contract_id
LEFT JOIN contract_delivery line ON line.id = contract_delivery_id
WHERE bought
