-- uses: job_distances pack_facts
WITH fed_jobs AS (
    SELECT supplier_id, job, min(steps) + 1 AS distance
    FROM (SELECT DISTINCT supplier_id, processing_work_id_in FROM pack_facts)
    JOIN job_distances ON origin = processing_work_id_in
    GROUP BY ALL
), ways AS (
    SELECT supplier_id, id, 0 AS distance FROM pack_facts
    UNION ALL
    SELECT supplier_id, id, distance FROM fed_jobs JOIN product ON processing_work_id_out = job
), reached AS (
    SELECT supplier_id, id, min(distance) AS distance FROM ways GROUP BY ALL
)
SELECT reached.supplier_id, customer_id, count(*) AS packs,
       count(*) FILTER (distance = 0) AS direct_packs, count(shipment_id) AS shipped_packs,
       max(distance) AS max_distance
FROM reached JOIN pack_facts USING (id)
WHERE reached.supplier_id NOTNULL AND customer_id NOTNULL
GROUP BY ALL
