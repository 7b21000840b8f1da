-- uses: pack_facts
WITH candidates AS (
    SELECT status, volume, wrote_off AS maha_kantud, actual_used NOTNULL AS tarbitud,
           shipment_id NOTNULL OR account_id_stock <> 1 AS ekspedeeritud,
           bron OR contract_id NOTNULL OR contract_delivery_id NOTNULL AS reserveeritud,
           processing_work_id_in NOTNULL AS tootmises
    FROM pack_facts
)
SELECT status AS material_status, other AS overridden_status, count(*) AS packs,
       ifnull(sum(volume), 0)::DOUBLE AS volume_m3
FROM (UNPIVOT candidates ON COLUMNS(* EXCLUDE (status, volume)) INTO NAME other VALUE applies)
WHERE applies AND other <> status
GROUP BY ALL
