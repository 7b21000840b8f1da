-- uses: line_origins pack_facts
WITH mondays AS (
    FROM generate_series(TIMESTAMP '2022-01-03', TIMESTAMP '2025-06-16', INTERVAL 7 DAYS) t(monday)
), arrivals AS (
    SELECT purchase_contract_row_id AS line_id, arrived,
           sum(count(*)) OVER (PARTITION BY line_id ORDER BY arrived) AS so_far
    FROM pack_facts WHERE arrived NOTNULL GROUP BY line_id, arrived
), behind AS (
    SELECT monday, supplier_id, packs - ifnull(so_far, 0) AS missing
    FROM mondays JOIN line_origins ON due < monday
    ASOF LEFT JOIN arrivals ON line_id = id AND monday > arrived
    WHERE in_mart AND missing > 0
)
SELECT monday::DATE AS week_start, count(missing) AS lines_behind,
       ifnull(sum(missing), 0)::BIGINT AS missing_packs,
       count(DISTINCT supplier_id) AS suppliers_behind
FROM mondays LEFT JOIN behind USING (monday)
GROUP BY monday
