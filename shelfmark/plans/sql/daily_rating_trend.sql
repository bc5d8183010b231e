SELECT DISTINCT id_product, data_review,
       count(*) OVER that_day AS day_reviews, avg(rating) OVER that_day AS day_rating,
       count(*) OVER so_far AS running_reviews, avg(rating) OVER so_far AS running_rating
FROM review WHERE id_product IS NOT NULL AND data_review IS NOT NULL AND rating IS NOT NULL
WINDOW that_day AS (PARTITION BY id_product, data_review),
       so_far AS (PARTITION BY id_product ORDER BY data_review)
