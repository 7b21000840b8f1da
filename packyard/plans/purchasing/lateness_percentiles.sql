-- uses: pack_facts
WITH sorted AS (
    SELECT supplier_id, count(*) AS packs, list(lateness ORDER BY lateness) AS days
    FROM pack_facts WHERE supplier_id NOTNULL AND lateness NOTNULL GROUP BY supplier_id
)
SELECT supplier_id, packs, days[(50 * packs + 99) // 100] AS p50_days_late,
       days[(90 * packs + 99) // 100] AS p90_days_late,
       days[(99 * packs + 99) // 100] AS p99_days_late
FROM sorted
