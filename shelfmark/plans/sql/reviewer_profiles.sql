WITH written AS (
    SELECT *,
           nullif(data_review - lag(data_review) OVER (PARTITION BY customer ORDER BY data_review), 0)
               AS gap,
           count(prod_group) OVER (PARTITION BY customer, prod_group) AS in_group
    FROM review LEFT JOIN product USING (id_product)
)
SELECT id_customer, count(id_review) AS reviews, count(DISTINCT id_product) AS products,
       avg(rating) AS mean_rating, min(data_review) AS first_review,
       max(data_review) AS last_review, max(gap)::INT AS longest_gap,
       first(prod_group ORDER BY in_group DESC, prod_group) AS favourite_group
FROM reviewer LEFT JOIN written ON customer = id_customer GROUP BY id_customer
