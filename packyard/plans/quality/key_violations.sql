WITH keyed(check_name, key_1, key_2, incomplete) AS (
    SELECT 'pack_length', product_id::VARCHAR, trunc(length)::BIGINT::VARCHAR,
           product_id ISNULL OR length ISNULL
    FROM product_piece
    UNION ALL SELECT 'pack_label', number1, NULL, number1 ISNULL FROM product
    UNION ALL SELECT 'contract_number', number::VARCHAR, NULL, number ISNULL FROM trade_contract
)
SELECT check_name, key_1, key_2, if(incomplete, 'null_key', 'duplicate') AS problem,
       count(*) AS row_count
FROM keyed
GROUP BY check_name, key_1, key_2, incomplete
HAVING incomplete OR count(*) > 1
