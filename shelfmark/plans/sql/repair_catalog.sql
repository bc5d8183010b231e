WITH RECURSIVE
{{category_walks}},
rooted AS (
    SELECT id_category FROM walk WHERE father = id_category AND id_category = list_min(visited)
    UNION
    SELECT id_category FROM categories
    WHERE id_category_father NOT IN (SELECT id_category FROM categories)
),
filed AS (
    SELECT DISTINCT *, id_product IN (SELECT id_product FROM product)
           AND id_category_son IN (SELECT id_category FROM categories) AS sound
    FROM product_categories
),
implied(id_product, id_category_son) AS (
    SELECT id_product, id_category_son FROM filed WHERE sound
    UNION
    SELECT id_product, id_category_father
    FROM implied JOIN categories ON id_category = id_category_son
    WHERE id_category_father IS NOT NULL AND id_category NOT IN (FROM rooted)
),
checked AS (
    SELECT id_review,
           (id_product IS NOT NULL AND id_product NOT IN (SELECT id_product FROM product))
           OR (customer IS NOT NULL AND customer NOT IN (FROM reviewer)) AS orphan,
           id_review > min(id_review) OVER (
               PARTITION BY id_product, data_review, customer, rating, votes, helpful) AS repeated
    FROM review
)
SELECT 'categories' AS table_name, CAST(id_category AS VARCHAR) AS row_key, 'rooted' AS action
FROM rooted
UNION ALL
SELECT 'product_categories', id_product || ',' || id_category_son, 'orphan' FROM filed WHERE NOT sound
UNION ALL
SELECT 'product_categories', id_product || ',' || id_category_son, 'added'
FROM (FROM implied EXCEPT FROM product_categories)
UNION ALL
SELECT DISTINCT 'product_similar', id_product || ',' || asin_similar, 'orphan'
FROM product_similar
WHERE id_product NOT IN (SELECT id_product FROM product)
   OR asin_similar NOT IN (SELECT asin FROM product WHERE asin IS NOT NULL)
UNION ALL
SELECT 'review', CAST(id_review AS VARCHAR), if(orphan, 'orphan', 'repeat')
FROM checked WHERE orphan OR repeated
