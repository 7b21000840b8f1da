-- Prices are taken in cents, where halves and quarters are exact doubles.
WITH priced AS (
    SELECT line.id, article_group_id, (100 * price_m3)::BIGINT AS cents,
           median(cents) OVER same_group AS middle, count(*) OVER same_group AS lines
    FROM contract_delivery line
    JOIN contract_goods goods ON goods.id = contract_goods_id
    JOIN code_list ON kind = 'article' AND code_list.id = article_id
    WHERE purchase AND price_m3 NOTNULL AND article_group_id NOTNULL
    WINDOW same_group AS (PARTITION BY article_group_id)
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY article_group_id) AS usual FROM priced
)
SELECT id AS order_line_id, article_group_id, cents / 100 AS price_m3,
       middle / 100 AS median_price, usual / 100 AS median_deviation
FROM spread
WHERE lines >= 5 AND usual > 0 AND abs(cents - middle) > 5 * usual
