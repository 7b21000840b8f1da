WITH counters AS (
    SELECT id, finished OR packs::BIGINT - packs_shipped - packs_stock <= 0 AS closed,
           ifnull(COLUMNS('^packs_'), 0)::BIGINT,
           ifnull(COLUMNS('meters_(done|stock|shipped)$'), 0),
           if(pieces NOTNULL, ifnull(COLUMNS('^pieces_'), 0), NULL)::BIGINT,
           if(bundle_size NOT IN (0, 1), bundle_size, NULL)::BIGINT AS per_bundle,
           volume_coef::DECIMAL(20, 6) AS coef
    FROM contract_delivery LEFT JOIN delivery_filled ON contract_delivery_id = id
), amounts AS (
    SELECT id, closed, per_bundle,
           {needed: packs - packs_done, balance: packs - packs_shipped,
            done: packs_done, stock: packs_stock, shipped: packs_shipped} AS pk,
           {needed: meters - meters_done, done: meters_done, stock: meters_stock,
            shipped: meters_shipped, balance: meters - meters_shipped} AS m,
           {needed: square_meters - square_meters_done, done: square_meters_done,
            balance: square_meters - square_meters_shipped, stock: square_meters_stock,
            shipped: square_meters_shipped} AS m2,
           {needed: pieces - pieces_done, done: pieces_done, stock: pieces_stock,
            shipped: pieces_shipped, balance: pieces - pieces_shipped} AS pc,
           load_meters_shipped AS loads, coef, NULL::BIGINT AS no_count, NULL::DOUBLE AS no_amount
    FROM contract_delivery JOIN counters USING (id)
)
SELECT line.* REPLACE (
           delivery_number::BIGINT AS delivery_number, meters::DOUBLE AS meters,
           packs::BIGINT AS packs, square_meters::DOUBLE AS square_meters,
           pieces::BIGINT AS pieces, bundle_size::BIGINT AS bundle_size, volume::DOUBLE AS volume,
           volume2::DOUBLE AS volume2, volume3::DOUBLE AS volume3,
           volume_coef::DOUBLE AS volume_coef, length_min::DOUBLE AS length_min,
           length::DOUBLE AS length, price_m3::DOUBLE AS price_m3,
           meter_price::DOUBLE AS meter_price),
       ifnull(length_min, length)::DOUBLE length_min2,
       pk.needed packs_needed, pk.balance packs_balance, pk.done packs_done, pk.stock packs_stock,
       pk.shipped packs_shipped,
       no_count packs_semi, no_count packs_finished, no_count packs_unpacked,
       m.needed::DOUBLE meters_needed, m.done::DOUBLE meters_done, m.stock::DOUBLE meters_stock,
       (m.shipped + loads)::DOUBLE meters_shipped, (m.balance - loads)::DOUBLE meters_balance,
       no_amount meters_finished, no_amount meters_semi, no_amount meters_unpacked,
       m2.needed::DOUBLE square_meters_needed, m2.balance::DOUBLE square_meters_balance,
       m2.done::DOUBLE square_meters_done, m2.stock::DOUBLE square_meters_stock,
       m2.shipped::DOUBLE square_meters_shipped, no_amount square_meters_finished,
       no_amount square_meters_semi, no_amount square_meters_unpacked,
       pc.needed pieces_needed, pc.done pieces_done, pc.stock pieces_stock,
       pc.shipped pieces_shipped, pc.balance pieces_balance,
       no_count pieces_finished, no_count pieces_semi, no_count pieces_unpacked,
       (m.needed * coef)::DOUBLE volume_needed, (m.done * coef)::DOUBLE volume_done,
       (m.stock * coef)::DOUBLE volume_stock, (m.shipped * coef)::DOUBLE volume_shipped,
       (m.balance * coef)::DOUBLE volume_balance,
       no_amount volume_finished, no_amount volume_semi, no_amount volume_unpacked,
       pieces // per_bundle bundles, pc.needed // per_bundle bundles_needed,
       pc.done // per_bundle bundles_done, pc.stock // per_bundle bundles_stock,
       pc.shipped // per_bundle bundles_shipped, pc.balance // per_bundle bundles_balance,
       no_count bundles_finished, no_count bundles_semi, no_count bundles_unpacked,
       closed IS NOT TRUE AS active,
       (SELECT name FROM code_list code WHERE kind = 'user'
        AND code.id = ifnull(user_id_trader_seller, user_id_trader)) trader,
       (SELECT name FROM code_list code WHERE kind = 'payment_condition'
        AND code.id = ifnull(payment_condition_id_seller, payment_condition_id)) payment_condition,
       (m.needed * meter_price::DECIMAL(20, 2))::DOUBLE total_needed
FROM contract_delivery line
JOIN amounts USING (id)
JOIN trade_contract deal ON deal.id = line.contract_id
WHERE purchase
