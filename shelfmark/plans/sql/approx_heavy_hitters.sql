WITH counted(kind, item, reviews) AS (
    SELECT 'customer', customer, count(*) FROM review GROUP BY customer
    UNION ALL
    SELECT 'product', id_product::VARCHAR, count(*) FROM review GROUP BY id_product
)
FROM counted WHERE item IS NOT NULL AND reviews * 1000 >= (SELECT count(*) FROM review)
