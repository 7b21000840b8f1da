-- uses: line_origins
WITH yearly AS (
    SELECT year(deal.sentdate) AS contract_year, supplier_id, supplier_name,
           sum(volume::DECIMAL(20, 6) * price_m3) AS amount
    FROM line_origins
    WHERE in_mart AND deal.sentdate NOTNULL AND volume > 0 AND price_m3 > 0
    GROUP BY ALL
)
SELECT contract_year, supplier_id, supplier_name, amount::DOUBLE AS spend,
       row_number() OVER ranked AS spend_rank, amount / sum(amount) OVER whole AS spend_share,
       sum(amount) OVER ranked / sum(amount) OVER whole AS cumulative_share
FROM yearly
WINDOW whole AS (PARTITION BY contract_year),
       ranked AS (PARTITION BY contract_year ORDER BY amount DESC, supplier_id)
