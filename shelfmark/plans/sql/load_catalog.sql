WITH {{loaded_dump}}
SELECT id_product, asin, title, prod_group, total_review, salesrank, avg_rating,
       (SELECT count(*) FROM loaded_review r WHERE r.id_product = p.id_product) AS downloaded,
       (SELECT count(DISTINCT asin_similar)
        FROM listed l SEMI JOIN loaded_record USING (file_no, record_no)
        WHERE l.id_product = p.id_product AND asin_similar IN (SELECT asin FROM loaded_product)
       ) AS num_similares,
       (SELECT count(DISTINCT id_category)
        FROM node n SEMI JOIN loaded_record USING (file_no, record_no)
        WHERE n.id_product = p.id_product AND coalesce(length(category_name), 0) <= 100
       ) AS num_categorias
FROM loaded_product p
