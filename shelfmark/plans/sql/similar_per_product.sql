SELECT id_product, count(*) AS similar_count FROM product_similar GROUP BY ALL
