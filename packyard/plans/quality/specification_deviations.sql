-- uses: line_origins
SELECT supplier_id, count(DISTINCT pack.id) AS packs,
       count(DISTINCT pack.id) FILTER (
           goods.species_id NOTNULL AND pack.species_id IS DISTINCT FROM goods.species_id
       ) AS wrong_species,
       count(DISTINCT pack.id) FILTER (
           goods.grade_id NOTNULL AND pack.grade_id IS DISTINCT FROM goods.grade_id) AS wrong_grade,
       count(DISTINCT pack.id) FILTER (
           goods.cert_id NOTNULL AND pack.cert_id IS DISTINCT FROM goods.cert_id) AS wrong_cert,
       count(DISTINCT pack.id) FILTER (
           height_purchase < goods.height OR width_purchase < goods.width) AS undersized,
       count(DISTINCT pack.id) FILTER (
           trunc(piece.length) NOT BETWEEN ifnull(goods.length_min, goods.length) AND goods.length
       ) AS wrong_length
FROM product pack
JOIN line_origins origin ON origin.id = purchase_contract_row_id
LEFT JOIN product_piece piece ON product_id = pack.id
WHERE supplier_id NOTNULL
GROUP BY supplier_id
