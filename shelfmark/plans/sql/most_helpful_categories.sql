WITH per_product AS (
    SELECT id_product, avg(helpful) AS helpfulness
    FROM review WHERE rating IN (4, 5) AND helpful IS NOT NULL GROUP BY id_product
)
SELECT id_category, category_name, count(*) AS products, avg(helpfulness) AS mean_helpful
FROM categories
JOIN (SELECT DISTINCT * FROM product_categories) ON id_category = id_category_son
JOIN per_product USING (id_product)
GROUP BY id_category, category_name
ORDER BY round(mean_helpful, 6) DESC, id_category LIMIT 5
