WITH busy AS (
    SELECT id_product, data_review, count(*) AS day_reviews, avg(rating) AS day_rating
    FROM review WHERE id_product IS NOT NULL AND data_review IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT b.id_product, b.data_review, day_reviews, count(id_review) AS prior_reviews, day_rating
FROM busy b
LEFT JOIN review r ON r.id_product = b.id_product AND b.data_review - r.data_review BETWEEN 1 AND 28
GROUP BY ALL HAVING day_reviews > count(id_review)
