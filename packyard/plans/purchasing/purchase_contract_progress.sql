-- uses: purchase_order_lines
WITH contracts AS (
    SELECT COLUMNS('^purchase_contract_'), supplier_id, supplier_name, count(*) AS order_lines,
           count(*) FILTER (is_active = 1 AND pending_meters > 0) AS awaited_lines,
           count(*) FILTER (is_overdue = 1) AS overdue_lines,
           ifnull(sum(ordered_volume::DECIMAL(15, 6)), 0)::DOUBLE AS ordered_m3,
           ifnull(sum(received_volume::DECIMAL(18, 4)), 0)::DOUBLE AS received_m3,
           min(order_due_date) FILTER (is_active = 1 AND pending_meters > 0) AS next_due_date
    FROM purchase_order_lines
    GROUP BY ALL
)
SELECT *,
       if(purchase_contract_archived,
          if(overdue_lines > 0, 'archived_but_overdue', NULL),
          if(awaited_lines = 0 AND overdue_lines = 0, 'ready_to_archive', NULL)) AS attention
FROM contracts
