-- uses: line_origins pack_facts
WITH outcomes(table_name, outcome, volume) AS (
    SELECT 'contract_delivery',
           CASE WHEN in_mart THEN 'loaded'
                WHEN NOT ifnull(purchase, false) THEN 'not_purchase'
                WHEN archived ISNULL THEN 'archived_unknown'
                WHEN archived THEN 'archived'
                WHEN deal.id NOTNULL THEN 'no_supplier'
                WHEN goods.id NOTNULL THEN 'no_contract'
                ELSE 'no_goods' END,
           volume
    FROM line_origins
    UNION ALL
    SELECT 'product', if(bought, if(measured, 'loaded', 'unmeasured'), 'not_purchased'), volume
    FROM pack_facts
)
SELECT table_name, outcome, count(*) AS row_count, ifnull(sum(volume), 0)::DOUBLE AS volume_m3
FROM outcomes
GROUP BY ALL
