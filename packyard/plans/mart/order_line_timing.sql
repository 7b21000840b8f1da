-- uses: pack_facts
SELECT line.id AS order_line_id, TIMESTAMP '2025-06-16 12:00:00' AS snapshot_date,
       if(finished, 0, if(due ISNULL, NULL,
          if(due < snapshot_date AND meters > coalesce(meters_done, 0), 1, 0)))::BIGINT is_overdue,
       snapshot_date::DATE - due::DATE AS days_since_due,
       span.earliest AS first_arrival_date, span.latest AS last_arrival_date,
       span.earliest::DATE - due::DATE AS days_first_arrival_vs_due
FROM contract_delivery line
LEFT JOIN delivery_filled ON contract_delivery_id = line.id,
LATERAL (
    SELECT min(arrived) AS earliest, max(arrived) AS latest
    FROM pack_facts WHERE purchase_contract_row_id = line.id
) span
WHERE purchase
