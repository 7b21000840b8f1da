WITH companions AS (
    SELECT purchase_waybill_id, purchase_contract_row_id AS line_id, count(*) AS packs
    FROM product
    WHERE purchase_contract_row_id IN (SELECT id FROM contract_delivery)
    GROUP BY ALL
), suggestions AS (
    SELECT purchase_waybill_id, count(*) AS lines,
           first(line_id ORDER BY packs DESC, line_id) AS line_id, max(packs) AS packs
    FROM companions GROUP BY purchase_waybill_id
)
SELECT id AS product_id, purchase_waybill_id AS waybill_id, ifnull(lines, 0) AS candidate_lines,
       line_id AS suggested_line_id, ifnull(packs, 0) AS supporting_packs
FROM product LEFT JOIN suggestions USING (purchase_waybill_id)
WHERE purchase_waybill_id NOTNULL AND purchase_contract_row_id ISNULL
