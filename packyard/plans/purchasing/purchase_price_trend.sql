-- uses: line_origins
WITH months AS (
    SELECT article_group_id, date_trunc('month', deal.sentdate)::DATE AS contract_month,
           count(*) AS priced_lines, sum(volume)::DOUBLE AS ordered_m3,
           sum(volume::DECIMAL(20, 6) * price_m3) / sum(volume) AS avg_price_m3
    FROM line_origins JOIN code_list ON kind = 'article' AND code_list.id = goods.article_id
    WHERE in_mart AND price_m3 > 0 AND volume > 0
      AND deal.sentdate NOTNULL AND article_group_id NOTNULL
    GROUP BY ALL
)
SELECT this.*, earlier.contract_month AS previous_month,
       this.avg_price_m3 / earlier.avg_price_m3 AS price_ratio
FROM months this
ASOF LEFT JOIN months earlier
    ON this.article_group_id = earlier.article_group_id
   AND this.contract_month > earlier.contract_month
