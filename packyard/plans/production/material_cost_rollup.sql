-- Cost is pushed forward one job at a time; `flow` holds what reaches a job after each step.
WITH RECURSIVE packs AS (
    SELECT pack.id, processing_work_id_out AS maker,
           if(maker ISNULL OR maker < processing_work_id_in, processing_work_id_in, NULL) AS taker,
           ifnull(pack.volume::DECIMAL(20, 6) * price_m3, 0)::DOUBLE AS own,
           if(pack.volume > 0, pack.volume, 0) AS weight,
           if(sum(weight) OVER batch > 0, weight / sum(weight) OVER batch, 1 / count(*) OVER batch)
               AS portion
    FROM product pack LEFT JOIN contract_delivery line ON line.id = purchase_contract_row_id
    WINDOW batch AS (PARTITION BY processing_work_id_out)
), flow(job, amount, stage) AS (
    SELECT taker, sum(own), 1 FROM packs WHERE taker NOTNULL GROUP BY taker
    UNION ALL
    SELECT DISTINCT maker, 0, 1 FROM packs WHERE maker NOTNULL
    UNION ALL
    SELECT taker, sum(amount * portion), stage + 1
    FROM flow JOIN packs ON maker = job WHERE taker NOTNULL GROUP BY taker, stage
), jobs AS (
    SELECT job, sum(amount) AS amount, max(stage) AS stage FROM flow GROUP BY job
)
SELECT id AS product_id, stage::BIGINT AS stage, own + amount * portion AS material_cost
FROM packs JOIN jobs ON job = maker
