-- uses: pack_facts pack_whereabouts
SELECT product_id, number1 AS product_label, processing_work_id_in AS work_id,
       COLUMNS('^work_in_'), volume::DOUBLE AS volume_m3,
       (volume::DECIMAL(20, 6) * price_m3)::DOUBLE AS purchase_value
FROM pack_facts JOIN pack_whereabouts ON product_id = id
WHERE status = 'tootmises' AND (work_in_status = 'Finished' OR work_in_archived)
