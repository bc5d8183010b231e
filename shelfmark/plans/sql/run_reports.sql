WITH {{review_counts}}
SELECT '02_top_5_produtos_com_mais_reviews' AS report,
       row_number() OVER (ORDER BY quantidade_reviews DESC, id_product)::INT AS pos,
       id_product, nullif(title, '') AS title, quantidade_reviews AS quantity
FROM counted QUALIFY pos <= 5
UNION ALL SELECT '01_contagem_total_produtos', 1, NULL, NULL, count(*) FROM product
UNION ALL SELECT '03_quantidade_de_review', 1, NULL, NULL, count(*) FROM review
