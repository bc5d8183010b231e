WITH RECURSIVE {{category_walks}},
held AS (
    SELECT reached, id_product, min(distance) AS nearest
    FROM walk JOIN product_categories ON id_category = id_category_son GROUP BY ALL
)
SELECT id_category,
       (SELECT count(*) FROM walk WHERE reached = c.id_category) AS subtree_size,
       (SELECT count(*) FROM held WHERE reached = c.id_category) AS products,
       (SELECT count(*) FROM held JOIN review USING (id_product) WHERE reached = c.id_category)
           AS reviews,
       (SELECT count(*) FROM held WHERE reached = c.id_category AND nearest > 0)
           AS unlinked_products
FROM categories c
