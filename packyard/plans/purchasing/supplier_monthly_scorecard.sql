-- uses: pack_facts
WITH months AS (
    SELECT supplier_id, date_trunc('month', arrived)::DATE AS arrival_month, count(*) AS packs,
           count(*) FILTER (lateness <= 0) AS on_time_packs,
           100 * on_time_packs / packs AS on_time_pct
    FROM pack_facts
    WHERE measured AND supplier_id NOTNULL AND lateness NOTNULL
    GROUP BY 1, 2
)
SELECT *, 100 * sum(on_time_packs) OVER recent / sum(packs) OVER recent AS rolling_on_time_pct,
       rank() OVER (PARTITION BY arrival_month ORDER BY on_time_pct DESC) AS month_rank
FROM months
WINDOW recent AS (PARTITION BY supplier_id ORDER BY arrival_month RANGE INTERVAL 2 MONTHS PRECEDING)
