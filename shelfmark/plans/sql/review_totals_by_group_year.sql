SELECT ['group_year', 'group', 'year', 'all'][grouping(prod_group, review_year) + 1] AS grain,
       prod_group, review_year, count(*) AS reviews, count(DISTINCT id_product) AS products,
       count(DISTINCT customer) AS customers, avg(rating) AS mean_rating
FROM (SELECT *, year(data_review)::INT AS review_year FROM review)
LEFT JOIN product USING (id_product)
GROUP BY CUBE (prod_group, review_year) HAVING count(*) > 0
