SELECT prod_group,
       row_number() OVER (PARTITION BY prod_group ORDER BY count(*) DESC, customer)::INT AS pos,
       customer, count(*) AS reviews
FROM review JOIN product USING (id_product)
WHERE customer IS NOT NULL AND prod_group IS NOT NULL
GROUP BY prod_group, customer QUALIFY pos <= 10
