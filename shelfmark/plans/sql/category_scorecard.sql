WITH filed AS (
    SELECT id_category, category_name, id_product, id_review, rating, helpful,
           count(id_review) OVER (PARTITION BY id_category, id_product) AS product_reviews
    FROM categories
    LEFT JOIN (SELECT DISTINCT * FROM product_categories) ON id_category = id_category_son
    LEFT JOIN review USING (id_product)
)
SELECT id_category, category_name, count(DISTINCT id_product) AS products,
       count(id_review) AS reviews, avg(rating) AS mean_rating, avg(helpful) AS mean_helpful,
       first(id_product ORDER BY product_reviews DESC, id_product) AS top_product
FROM filed GROUP BY id_category, category_name
