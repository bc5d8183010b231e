WITH {{loaded_dump}}
SELECT id_product, asin, title, prod_group, total_review, salesrank, avg_rating, file_no,
       (SELECT count(*) FROM loaded_review r WHERE r.id_product = p.id_product) AS reviews
FROM loaded_product p
