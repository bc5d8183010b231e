audience AS MATERIALIZED (
    SELECT id_product, customer, count(*) OVER (PARTITION BY id_product) AS customers
    FROM review WHERE id_product IS NOT NULL AND customer IS NOT NULL GROUP BY id_product, customer
)
