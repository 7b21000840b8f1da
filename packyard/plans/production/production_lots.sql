-- Each job takes over the smallest pack id of its neighbours until nothing changes.
WITH RECURSIVE mentions AS (
    SELECT id, job, coalesce(purchase_contract_row_id, purchase_waybill_id) NOTNULL AS bought
    FROM product, unnest([processing_work_id_in, processing_work_id_out]) t(job)
    WHERE job NOTNULL
), neighbours AS (
    SELECT DISTINCT one.job, other.job AS neighbour FROM mentions one JOIN mentions other USING (id)
), labels(job, lot_id) USING KEY (job) AS (
    SELECT job, min(id) FROM mentions GROUP BY job
    UNION ALL
    SELECT neighbour, min(labels.lot_id)
    FROM labels JOIN neighbours USING (job) JOIN recurring.labels known ON known.job = neighbour
    WHERE labels.lot_id < known.lot_id
    GROUP BY neighbour
), lots AS (
    SELECT lot_id, count(DISTINCT id) AS lot_packs,
           count(DISTINCT id) FILTER (bought) AS lot_purchased_packs,
           count(DISTINCT job) AS lot_jobs
    FROM mentions JOIN labels USING (job) GROUP BY lot_id
)
SELECT DISTINCT id AS product_id, lots.*
FROM mentions JOIN labels USING (job) JOIN lots USING (lot_id)
