-- uses: line_origins
WITH overdue AS (
    SELECT supplier_id, meter_price::DECIMAL(20, 2) AS price,
           meters - ifnull(meters_done, 0) AS pending, DATE '2025-06-16' - due::DATE AS age,
           CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30'
                ELSE '0-7' END AS band
    FROM line_origins LEFT JOIN delivery_filled ON contract_delivery_id = id
    WHERE in_mart AND finished IS NOT TRUE AND due < '2025-06-16 12:00:00' AND pending > 0
)
SELECT supplier_id, ifnull(band, 'all') AS age_band, count(*) AS overdue_lines,
       sum(pending)::DOUBLE AS pending_meters,
       ifnull(sum(pending * price), 0)::DOUBLE AS pending_value,
       count(*) - count(price) AS unpriced_lines
FROM overdue
GROUP BY CUBE (supplier_id, band)
HAVING count(*) > 0
