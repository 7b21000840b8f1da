-- uses: job_distances
WITH origins AS (
    SELECT job, count(*) AS packs, count(DISTINCT purchase_contract_row_id) AS lines,
           min(steps) + 1 AS nearest, max(steps) + 1 AS farthest
    FROM product JOIN job_distances ON origin = processing_work_id_in
    WHERE coalesce(purchase_contract_row_id, purchase_waybill_id) NOTNULL
    GROUP BY job
)
SELECT id AS product_id, ifnull(packs, 0) AS origin_packs, ifnull(lines, 0) AS origin_lines,
       nearest AS nearest_origin, farthest AS farthest_origin
FROM product LEFT JOIN origins ON job = processing_work_id_out
WHERE processing_work_id_out NOTNULL
