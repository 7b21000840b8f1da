-- Each job that takes packs in, and the fewest steps from it to each job that it leads to, itself
-- included. A breadth-first search, and a building block.
WITH RECURSIVE walk(origin, job, steps) USING KEY (origin, job) AS (
    SELECT DISTINCT processing_work_id_in, processing_work_id_in, 0::BIGINT
    FROM product WHERE processing_work_id_in NOTNULL
    UNION ALL
    SELECT DISTINCT origin, processing_work_id_in, steps + 1
    FROM walk
    JOIN (SELECT DISTINCT processing_work_id_out, processing_work_id_in FROM product)
        ON processing_work_id_out = job AND processing_work_id_in NOTNULL
    ANTI JOIN recurring.walk seen
        ON seen.origin = walk.origin AND seen.job = processing_work_id_in
)
FROM walk
