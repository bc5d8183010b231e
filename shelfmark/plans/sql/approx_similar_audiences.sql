WITH {{audiences}}
SELECT a.id_product AS id_a, b.id_product AS id_b,
       count(*) / (a.customers + b.customers - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.customer = b.customer AND a.id_product < b.id_product
WHERE a.customers >= 5 AND b.customers >= 5
GROUP BY a.id_product, b.id_product, a.customers, b.customers HAVING jaccard >= 0.4
