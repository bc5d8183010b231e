WITH {{merged_dump}},
all_reviews AS (SELECT id_product FROM review UNION ALL SELECT id_product FROM unseen),
all_similar AS (
    FROM product_similar
    UNION ALL (
        SELECT id_product, asin_similar FROM listed SEMI JOIN sound USING (file_no, record_no)
        WHERE asin_similar IN (SELECT asin FROM merged)
        EXCEPT FROM product_similar
    )
),
all_filed AS (
    FROM product_categories
    UNION ALL (
        SELECT id_product, id_category FROM node SEMI JOIN sound USING (file_no, record_no)
        WHERE coalesce(length(category_name), 0) <= 100
        EXCEPT FROM product_categories
    )
)
SELECT id_product,
       (SELECT count(*) FROM all_reviews r WHERE r.id_product = m.id_product) AS downloaded,
       (SELECT count(*) FROM all_similar s WHERE s.id_product = m.id_product) AS num_similares,
       (SELECT count(*) FROM all_filed c WHERE c.id_product = m.id_product) AS num_categorias
FROM merged m
