-- DuckDB divides decimals as doubles, so the percentage is rounded in integer arithmetic.
WITH counted AS (
    SELECT id, packs::BIGINT AS packs, meters, volume, volume_coef::DECIMAL(20, 6) AS coef,
           finished, coalesce(COLUMNS('^(packs|meters)_(done|stock|shipped)$'), 0)
    FROM contract_delivery LEFT JOIN delivery_filled ON contract_delivery_id = id
    WHERE purchase
)
SELECT id AS order_line_id,
       packs_done::BIGINT AS received_packs, meters_done::DOUBLE AS received_meters,
       packs_stock::BIGINT AS stock_packs, meters_stock::DOUBLE AS stock_meters,
       packs_shipped::BIGINT AS shipped_packs, meters_shipped::DOUBLE AS shipped_meters,
       packs - packs_done AS pending_packs, (meters - meters_done)::DOUBLE AS pending_meters,
       packs - packs_shipped AS balance_packs, (meters - meters_shipped)::DOUBLE AS balance_meters,
       round(coef * meters_done, 4)::DOUBLE AS received_volume,
       round(coef * meters_stock, 4)::DOUBLE AS stock_volume,
       round(volume - coef * meters_done, 4)::DOUBLE AS pending_volume,
       if(meters > 0,
          sign(meters_done) * ((2000 * abs(1000 * meters_done)::HUGEINT + (1000 * meters)::HUGEINT)
                               // (2000 * meters)::HUGEINT) / 10,
          NULL) AS fulfillment_pct,
       if(finished OR packs - packs_shipped - packs_stock <= 0, 0, 1)::BIGINT AS is_active
FROM counted
