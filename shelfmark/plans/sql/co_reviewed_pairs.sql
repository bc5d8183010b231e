WITH {{audiences}}
SELECT a.id_product AS id_a, b.id_product AS id_b, count(*) AS shared_customers,
       count(*) * (SELECT count(DISTINCT customer) FROM audience) / (a.customers * b.customers)
           AS lift
FROM audience a JOIN audience b ON a.customer = b.customer AND a.id_product < b.id_product
GROUP BY a.id_product, b.id_product, a.customers, b.customers HAVING count(*) >= 3
