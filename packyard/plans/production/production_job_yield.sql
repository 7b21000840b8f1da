SELECT job.id AS work_id, job.number::BIGINT AS work_number,
       (SELECT name FROM code_list WHERE kind = 'enum' AND id = work_status_id) AS work_status,
       taken.packs AS input_packs, taken.waiting AS unconsumed_packs, made.packs AS output_packs,
       taken.m3::DOUBLE AS consumed_m3, made.m3::DOUBLE AS output_m3,
       if(taken.m3 > 0, 100 * made.m3 / taken.m3, NULL) AS yield_pct
FROM processing_work job,
LATERAL (
    SELECT count(*) AS packs, count(*) - count(actual_used) AS waiting,
           ifnull(sum(volume) FILTER (actual_used NOTNULL), 0) AS m3
    FROM product WHERE processing_work_id_in = job.id
) taken,
LATERAL (
    SELECT count(*) AS packs, ifnull(sum(volume), 0) AS m3
    FROM product WHERE processing_work_id_out = job.id
) made
