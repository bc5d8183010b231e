SELECT id_product, total_review, avg_rating, count(id_review) AS loaded,
       total_review - count(id_review) AS missing_reviews, avg(rating) AS loaded_rating,
       abs(avg_rating - avg(rating)) > 0.25 AS rating_differs
FROM product LEFT JOIN review USING (id_product)
GROUP BY id_product, total_review, avg_rating
