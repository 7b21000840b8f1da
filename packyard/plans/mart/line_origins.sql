-- Every line, with what can be reached from it through its goods row. A building block.
SELECT line.*,
       line AS line, goods AS goods, deal AS deal,
       seller.id AS supplier_id, seller.name AS supplier_name,
       concat(deal.number_prefix) || deal.number AS contract_number,
       (line.purchase AND NOT line.archived AND seller.id IS NOT NULL) IS TRUE AS in_mart
FROM contract_delivery line
LEFT JOIN contract_goods goods ON goods.id = line.contract_goods_id
LEFT JOIN trade_contract deal ON deal.id = goods.contract_id
LEFT JOIN trade_account seller ON seller.id = deal.account_id_supplier
