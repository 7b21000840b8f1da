-- uses: purchase_material_products purchase_order_lines
WITH state AS (
    SELECT order_line_id, is_overdue AS order_is_overdue, days_since_due AS order_days_since_due,
           fulfillment_pct AS order_fulfillment_pct
    FROM purchase_order_lines
)
SELECT product_id, product_label, purchase_contract_number, supplier_name, species_name,
       grade_name, spec_height, spec_width, spec_length, order_due_date, effective_arrival_date,
       days_late, is_on_time, material_status, consumed_at, sales_contract_number, customer_name,
       sales_delivery_due, product_comment, COLUMNS('^work_in_'), state.* EXCLUDE (order_line_id)
FROM purchase_material_products LEFT JOIN state USING (order_line_id)
