-- uses: pack_facts
SELECT pack.id product_id, note.id waybill_id,
       concat(number_prefix, note.number, number_suffix) waybill_number,
       number_seller waybill_seller_number, sentdate waybill_sent_date,
       arrival_date waybill_arrival_date, arrived effective_arrival_date, lateness days_late,
       if(arrived NOTNULL, (lateness <= 0) IS TRUE, NULL)::BIGINT is_on_time
FROM pack_facts pack LEFT JOIN purchase_waybill note ON note.id = purchase_waybill_id
WHERE bought
