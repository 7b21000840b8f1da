WITH open_lines AS (
    SELECT line.*, (meters - ifnull(meters_done, 0))::DECIMAL(20, 3) AS need,
           ifnull(user_id_trader_seller, user_id_trader) AS trader_id,
           ifnull(payment_condition_id_seller, payment_condition_id) AS terms_id
    FROM contract_delivery line
    JOIN trade_contract deal ON deal.id = contract_id
    LEFT JOIN delivery_filled ON contract_delivery_id = line.id
    WHERE purchase AND need > 0 AND finished IS NOT TRUE
      AND ifnull(packs::BIGINT - packs_shipped - packs_stock, 1) > 0
)
SELECT trader.name AS trader, terms.name AS payment_condition,
       date_trunc('month', due)::DATE AS due_month, count(*) AS open_lines,
       count(DISTINCT contract_id) AS open_contracts, sum(need)::DOUBLE AS meters_needed,
       ifnull(sum(need * volume_coef), 0)::DOUBLE AS volume_needed,
       ifnull(sum(need * meter_price), 0)::DOUBLE AS total_needed,
       count(*) - count(meter_price) AS unpriced_lines
FROM open_lines
LEFT JOIN code_list trader ON trader.kind = 'user' AND trader.id = trader_id
LEFT JOIN code_list terms ON terms.kind = 'payment_condition' AND terms.id = terms_id
GROUP BY ALL
