SELECT date_trunc('week', data_review)::DATE AS week_start, prod_group, count(*) AS reviews,
       avg(rating) AS mean_rating
FROM staged_review JOIN product USING (id_product) WHERE data_review IS NOT NULL GROUP BY ALL
