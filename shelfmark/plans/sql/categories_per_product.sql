SELECT id_product, count(*) AS category_count FROM product_categories GROUP BY ALL
