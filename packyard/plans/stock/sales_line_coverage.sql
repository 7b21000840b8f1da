-- uses: pack_facts
SELECT line.id AS sales_line_id, due AS sales_due, packs::BIGINT AS ordered_packs,
       count(pack.id) AS usable_packs, count(shipment_id) AS shipped_packs,
       count(*) FILTER (arrived::DATE > due::DATE) AS late_packs, max(arrived) AS last_arrival,
       if(packs < usable_packs, 0, packs - usable_packs) AS short_packs
FROM contract_delivery line
LEFT JOIN (FROM pack_facts WHERE wrote_off IS NOT TRUE AND actual_used ISNULL) pack
    ON contract_delivery_id = line.id
WHERE NOT purchase AND finished IS NOT TRUE AND archived IS NOT TRUE
GROUP BY line.id, due, packs
