-- uses: work_events
SELECT product_id, count(*) AS assignments, count(DISTINCT work_number) AS distinct_works,
       first(work_number ORDER BY id) AS first_work_number,
       last(work_number ORDER BY id) AS last_work_number
FROM work_events
WHERE happened = 'assignment'
GROUP BY product_id
HAVING count(*) >= 2
