-- uses: work_events
WITH originals AS (
    FROM work_events WHERE wr_created NOTNULL
    QUALIFY id = min(id) OVER (PARTITION BY product_id, description, user_id, wr_created)
)
SELECT id AS log_id, product_id, work_number, wr_created AS valid_from,
       lead(wr_created) OVER history AS valid_to, lead(happened) OVER history AS ended_by
FROM originals
WINDOW history AS (PARTITION BY product_id ORDER BY wr_created, id)
QUALIFY happened = 'assignment'
