SELECT description, count(*) AS cnt
FROM product_log
WHERE regexp_matches(lower(description), 'work|töö')
GROUP BY ALL
