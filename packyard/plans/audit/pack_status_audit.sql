-- uses: pack_facts
SELECT id AS product_id, actual_used, wrote_off, shipment_id, contract_delivery_id, bron,
       contract_id, processing_work_id_in, processing_work_id_out, processing_step_id_made,
       processing_step_id_used, account_id_stock, status AS material_status,
       (actual_used NOTNULL)::BIGINT AS is_consumed, (shipment_id NOTNULL)::BIGINT AS is_shipped,
       (bron IS TRUE OR contract_delivery_id NOTNULL)::BIGINT AS is_allocated
FROM pack_facts
