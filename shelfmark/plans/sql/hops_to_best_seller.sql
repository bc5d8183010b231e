WITH RECURSIVE {{links}},
reach(id_product, hops, id_best_seller) USING KEY (id_product) AS (
    SELECT id_product, 0, id_product FROM product WHERE salesrank BETWEEN 1 AND 100
    UNION ALL
    SELECT src, min(hops) + 1, min(id_best_seller) FROM reach JOIN link ON dst = id_product
    WHERE src NOT IN (SELECT id_product FROM recurring.reach)
    GROUP BY src
)
SELECT id_product, hops, id_best_seller FROM product LEFT JOIN reach USING (id_product)
