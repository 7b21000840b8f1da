-- uses: material_availability
WITH weeks AS (
    SELECT species_name, height, width,
           if(segment = 'tulemas' AND order_due_date >= '2025-06-16',
              date_trunc('week', order_due_date)::DATE, DATE '2025-06-16') AS week_start,
           ifnull(sum(m3::DECIMAL(18, 3)) FILTER (segment = 'vaba_ladu'), 0) AS here,
           ifnull(sum(m3::DECIMAL(18, 3)) FILTER (segment = 'tulemas'), 0) AS coming
    FROM material_availability GROUP BY ALL
)
SELECT species_name, height, width, week_start, here::DOUBLE AS free_m3,
       coming::DOUBLE AS incoming_m3, (sum(here + coming) OVER so_far)::DOUBLE AS available_m3
FROM weeks
WINDOW so_far AS (PARTITION BY species_name, height, width ORDER BY week_start)
