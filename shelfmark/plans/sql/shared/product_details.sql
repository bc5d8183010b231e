detailed AS (
    SELECT *,
           (SELECT count(*) FROM review r WHERE r.id_product = p.id_product) AS downloaded,
           (SELECT count(*) FROM product_similar s WHERE s.id_product = p.id_product)
               AS num_similares,
           (SELECT count(*) FROM product_categories c WHERE c.id_product = p.id_product)
               AS num_categorias
    FROM product p
)
