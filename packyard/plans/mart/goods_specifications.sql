SELECT goods.id AS contract_goods_id, goods.row_number::BIGINT AS goods_row_number,
       height::DOUBLE AS height, width::DOUBLE AS width,
       coalesce(length_min, length)::DOUBLE AS length_min, length::DOUBLE AS length,
       article.article_group_id, article.article_group,
       coalesce(article.article_base, article.article_der) AS article_name,
       article.type_id AS article_type_id,
       (SELECT name FROM code_list WHERE kind = 'species' AND id = species_id) AS species_name,
       (SELECT name FROM code_list WHERE kind = 'grade' AND id = grade_id) AS grade_name,
       (SELECT name FROM code_list WHERE kind = 'treatment' AND id = treatment_id) treatment_name,
       (SELECT name FROM code_list WHERE kind = 'enum' AND id = cert_id) AS cert_name,
       quality, material_spec, billed.*
FROM contract_goods goods
LEFT JOIN code_list article ON article.kind = 'article' AND article.id = goods.article_id,
LATERAL (
    SELECT nullif(count(*), 0) AS invoice_count,
           min(invoice_date) AS first_invoice_date, max(invoice_date) AS last_invoice_date
    FROM goods_invoice WHERE goods_invoice.contract_goods_id = goods.id
) billed
