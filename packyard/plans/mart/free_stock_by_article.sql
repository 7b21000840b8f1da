-- uses: purchase_material_products line_origins
WITH free AS (
    SELECT pack.*, nullif(origin.marking_comments, '') AS marking
    FROM purchase_material_products pack
    LEFT JOIN line_origins origin ON origin.id = order_line_id AND in_mart
    WHERE material_status = 'vaba'
)
SELECT species_name, grade_name, treatment_name, COLUMNS('^spec_'), cert_name, supplier_name,
       purchase_contract_number, count(DISTINCT product_id) AS free_packs,
       string_agg(DISTINCT product_comment, ' | ' ORDER BY product_comment) AS planner_comments,
       string_agg(DISTINCT marking, ' | ' ORDER BY marking) AS marking_comments
FROM free
GROUP BY ALL
