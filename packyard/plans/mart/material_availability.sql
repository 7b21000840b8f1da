-- uses: purchase_material_products purchase_order_lines
WITH stock AS (
    SELECT 'vaba_ladu' AS segment, species_name, grade_name, treatment_name,
           ifnull(spec_height, actual_height) AS height, ifnull(spec_width, actual_width) AS width,
           spec_length_min AS length_min, ifnull(spec_length, actual_length_mm) AS length,
           cert_name, supplier_name, purchase_contract_number, purchase_contract_archived,
           order_due_date, marking_comments, actual_length_mm, count(DISTINCT product_id) AS packs,
           round(sum(actual_volume_m3::DECIMAL(15, 6)), 3)::DOUBLE AS m3, product_comment
    FROM purchase_material_products
    LEFT JOIN (SELECT order_line_id, marking_comments FROM purchase_order_lines)
        USING (order_line_id)
    WHERE material_status = 'vaba'
    GROUP BY ALL
)
SELECT *,
       format('https://erp.example/stock?present=1&wt_f_height_purchase=%22{}%22'
              || '&wt_f_width_purchase=%22{}%22&wt_f_length={}&wt_f_comment=-&',
              round(height)::BIGINT, round(width)::BIGINT, actual_length_mm) AS erp_url
FROM stock
UNION ALL BY NAME
SELECT 'tulemas' AS segment, species_name, grade_name, treatment_name, cert_name, supplier_name,
       height, width, length_min, length, purchase_contract_number, purchase_contract_archived,
       order_due_date, marking_comments, pending_packs AS packs,
       round(pending_volume::DECIMAL(18, 4), 3)::DOUBLE AS m3
FROM purchase_order_lines
WHERE is_active = 1 AND pending_meters > 0 AND NOT ifnull(purchase_contract_archived, false)
