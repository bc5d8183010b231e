SELECT id_product, count(*) AS review_count FROM review WHERE id_product IS NOT NULL GROUP BY ALL
