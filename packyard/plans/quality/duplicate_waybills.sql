WITH entered AS (
    SELECT id, sentdate::DATE AS sent_day,
           translate(trim(number_seller, ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS seller_number
    FROM purchase_waybill
)
SELECT id AS waybill_id, min(id) OVER note AS kept_waybill_id, seller_number, sent_day,
       count(*) OVER note AS entries,
       (SELECT count(*) FROM product WHERE purchase_waybill_id = entered.id) AS packs_to_move
FROM entered
WHERE seller_number <> '' AND sent_day NOTNULL
WINDOW note AS (PARTITION BY seller_number, sent_day)
QUALIFY id > kept_waybill_id
