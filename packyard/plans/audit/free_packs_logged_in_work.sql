-- uses: work_events pack_facts
SELECT product_id, id AS log_id, work_number, wr_created AS assigned_at
FROM work_events
WHERE happened <> 'consumption'
  AND product_id IN (SELECT id FROM pack_facts WHERE bought AND status = 'vaba')
QUALIFY happened = 'assignment'
    AND row_number() OVER (PARTITION BY product_id ORDER BY wr_created DESC NULLS LAST, id DESC) = 1
