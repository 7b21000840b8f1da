-- uses: goods_specifications
WITH ordered AS (
    SELECT contract_goods_id, ifnull(sum(COLUMNS('^(volume[23]?|meters)$')), 0)::DOUBLE,
           ifnull(sum(meters_shipped), 0) AS gone, ifnull(sum(meters_stock), 0) AS held,
           sum(meters - ifnull(meters_shipped, 0)) AS rest, min(due) AS opens, max(due) AS closes
    FROM contract_delivery LEFT JOIN delivery_filled ON contract_delivery_id = id
    WHERE purchase
    GROUP BY contract_goods_id
)
SELECT goods.id, contract_id, number_full contract, goods_row_number AS row_number,
       spec.height, spec.width, height2_fixed::DOUBLE height2, width2_fixed::DOUBLE width2,
       height3_fixed::DOUBLE height3, width3_fixed::DOUBLE width3,
       goods.length_min::DOUBLE length_min, spec.length, article_group_id, article_group,
       treatment_name treatment, cert_name cert, invoice_count invoices, status_to_customer,
       account_id, volume, volume2, volume3, meters,
       gone::DOUBLE meters_shipped, rest::DOUBLE meters_balance, held::DOUBLE meters_stock,
       (gone * volume_coef)::DOUBLE volume_shipped, (rest * volume_coef)::DOUBLE volume_balance,
       (held * volume_coef)::DOUBLE volume_stock,
       (gone * volume2_coef)::DOUBLE volume2_shipped, (rest * volume2_coef)::DOUBLE volume2_balance,
       (held * volume2_coef)::DOUBLE volume2_stock,
       (gone * volume3_coef)::DOUBLE volume3_shipped, (rest * volume3_coef)::DOUBLE volume3_balance,
       (held * volume3_coef)::DOUBLE volume3_stock,
       opens from_date, closes to_date, last_invoice_date,
       ifnull(last_invoice_date, opens) last_invoice_or_start,
       buyer.name account, seller.name supplier, direction::BIGINT direction, archived
FROM ordered
JOIN goods_specifications spec USING (contract_goods_id)
JOIN contract_goods goods ON goods.id = contract_goods_id
JOIN trade_contract deal ON deal.id = contract_id
JOIN trade_account buyer ON buyer.id = account_id
JOIN trade_account seller ON seller.id = account_id_supplier
