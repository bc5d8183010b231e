WITH gone AS (SELECT id_product FROM product WHERE prod_group = 'Video'),
reviews AS (SELECT customer, coalesce(id_product IN (FROM gone), false) AS goes FROM review),
marked(table_name, goes) AS (
    SELECT 'product', id_product IN (FROM gone) FROM product
    UNION ALL SELECT 'categories', false FROM categories
    UNION ALL SELECT 'product_categories', id_product IN (FROM gone) FROM product_categories
    UNION ALL
    SELECT 'product_similar', id_product IN (FROM gone) OR asin_similar IN (
        SELECT asin FROM product WHERE prod_group = 'Video' AND asin IS NOT NULL
        EXCEPT SELECT asin FROM product WHERE prod_group IS DISTINCT FROM 'Video')
    FROM product_similar
    UNION ALL
    SELECT 'reviewer', id_customer IN (
        SELECT customer FROM reviews WHERE goes AND customer IS NOT NULL
        EXCEPT SELECT customer FROM reviews WHERE NOT goes)
    FROM reviewer
    UNION ALL SELECT 'review', goes FROM reviews
    UNION ALL
    SELECT unnest(['product', 'categories', 'product_categories', 'product_similar', 'reviewer',
                   'review']), NULL
)
SELECT table_name, count(*) FILTER (NOT goes) AS kept, count(*) FILTER (goes) AS archived
FROM marked GROUP BY table_name
