SELECT prod_group,
       row_number() OVER (PARTITION BY prod_group ORDER BY avg(helpful) DESC, id_product)::INT
           AS pos,
       id_product, count(*) AS favourable_reviews, avg(helpful) AS mean_helpful
FROM review JOIN product USING (id_product)
WHERE rating IN (4, 5) AND helpful IS NOT NULL AND prod_group IS NOT NULL
GROUP BY prod_group, id_product QUALIFY pos <= 10
