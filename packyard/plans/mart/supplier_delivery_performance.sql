-- uses: pack_facts
-- Ratios are rounded half away from zero in integer arithmetic.
WITH tallies AS (
    SELECT supplier_id, supplier_name, count(DISTINCT id) AS packs,
           count(DISTINCT id) FILTER (lateness <= 0) AS punctual,
           sum(lateness) AS days, count(*) AS pieces, max(lateness) AS worst
    FROM pack_facts JOIN product_piece ON product_id = id
    WHERE lateness NOTNULL
    GROUP BY ALL
)
SELECT supplier_id, supplier_name, packs AS total_received_packs, punctual AS on_time_packs,
       packs - punctual AS late_packs,
       ((2000 * punctual + packs) // (2 * packs)) / 10 AS on_time_pct,
       sign(days) * ((20 * abs(days) + pieces) // (2 * pieces)) / 10 AS avg_days_late,
       worst AS max_days_late
FROM tallies
