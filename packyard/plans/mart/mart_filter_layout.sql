-- uses: purchase_order_lines purchase_material_products
WITH lines AS (SELECT *, ordered_volume::DECIMAL(15, 6) AS m3 FROM purchase_order_lines),
packs AS (SELECT *, actual_volume_m3::DECIMAL(15, 6) AS m3 FROM purchase_material_products),
answers(filter_name, row_count, m3) AS (
    SELECT 'overdue_lines', count(*), sum(m3) FROM lines WHERE is_overdue = 1
    UNION ALL SELECT 'supplier_lines', count(*), sum(m3) FROM lines WHERE supplier_id = 4
    UNION ALL SELECT 'lines_due', count(*), sum(m3) FROM lines
              WHERE strftime(order_due_date, '%Y-%m') = '2025-06'
    UNION ALL SELECT 'free_packs', count(*), sum(m3) FROM packs WHERE material_status = 'vaba'
    UNION ALL SELECT 'supplier_free_packs', count(*), sum(m3) FROM packs
              WHERE material_status = 'vaba' AND supplier_id = 4
    UNION ALL SELECT 'line_packs', count(*), sum(m3) FROM packs WHERE order_line_id = 1
    UNION ALL SELECT 'packs_arrived', count(*), sum(m3) FROM packs
              WHERE strftime(effective_arrival_date, '%Y-%m') = '2025-05'
)
SELECT filter_name, row_count, ifnull(m3, 0)::DOUBLE AS volume_m3 FROM answers
