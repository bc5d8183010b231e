WITH RECURSIVE shown AS (
    SELECT id_product, customer, data_review, rating, count(*) OVER (PARTITION BY id_product) AS n
    FROM review
    WHERE id_product IS NOT NULL AND customer IS NOT NULL AND data_review IS NOT NULL
      AND rating IS NOT NULL
    GROUP BY id_product, customer, data_review, rating
),
edge AS MATERIALIZED (
    SELECT a.id_product AS src, b.id_product AS dst
    FROM shown a JOIN shown b USING (customer, data_review, rating)
    WHERE a.id_product <> b.id_product
    GROUP BY a.id_product, b.id_product, a.n, b.n
    HAVING count(*) >= 3 AND 2 * count(*) >= a.n + b.n - count(*)
),
{{components}}
SELECT node AS id_product, lowest AS id_family, count(*) OVER (PARTITION BY lowest) AS family_size
FROM component
