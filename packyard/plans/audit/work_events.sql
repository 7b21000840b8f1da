-- The log entries that record a move in or out of production. A building block.
WITH worded AS (
    SELECT *, lower(trim(description, ' ')) AS wording FROM product_log WHERE product_id NOTNULL
)
SELECT * EXCLUDE (wording),
       CASE WHEN wording SIMILAR TO '(added to work|lisatud töösse) [0-9]{1,9}' THEN 'assignment'
            WHEN wording SIMILAR TO '(removed from work|eemaldatud tööst) [0-9]{1,9}' THEN 'removal'
            WHEN wording IN ('consumed', 'ära kasutatud') THEN 'consumption' END AS happened,
       try_cast(regexp_extract(wording, '[0-9]+') AS BIGINT) AS work_number
FROM worded
WHERE happened NOTNULL
