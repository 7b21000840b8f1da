-- uses: material_cost_rollup
WITH sold AS (
    SELECT deal.id AS sales_contract_id, deal.account_id AS customer_id, processing_work_id_out,
           pack.volume::DECIMAL(20, 6) * sale.price_m3 AS earned,
           coalesce(material_cost, (pack.volume::DECIMAL(20, 6) * purchase.price_m3)::DOUBLE, 0) cost
    FROM product pack
    JOIN trade_contract deal ON deal.id = pack.contract_id
    LEFT JOIN contract_delivery sale ON sale.id = contract_delivery_id
    LEFT JOIN contract_delivery purchase ON purchase.id = purchase_contract_row_id
    LEFT JOIN material_cost_rollup ON product_id = pack.id
    WHERE shipment_id NOTNULL
)
SELECT sales_contract_id, customer_id, count(*) AS sold_packs,
       count(processing_work_id_out) AS made_packs, count(*) - count(earned) AS unpriced_packs,
       ifnull(sum(earned), 0)::DOUBLE AS revenue, sum(if(earned ISNULL, 0, cost)) AS material_cost,
       sum(if(earned ISNULL, cost, 0)) AS unpriced_cost,
       if(revenue > 0, material_cost / revenue, NULL) AS cost_share
FROM sold
GROUP BY 1, 2
