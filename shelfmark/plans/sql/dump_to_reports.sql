WITH {{loaded_dump}}
SELECT '02_top_5_produtos_com_mais_reviews' AS report,
       row_number() OVER (ORDER BY count(rating) DESC, id_product)::INT AS pos,
       id_product, title, count(rating) AS quantity
FROM loaded_product LEFT JOIN loaded_review USING (id_product)
GROUP BY id_product, title QUALIFY pos <= 5
UNION ALL SELECT '01_contagem_total_produtos', 1, NULL, NULL, count(*) FROM loaded_product
UNION ALL SELECT '03_quantidade_de_review', 1, NULL, NULL, count(*) FROM loaded_review
