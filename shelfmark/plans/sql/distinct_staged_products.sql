SELECT min(row_no) AS first_row_no, id_product, asin, title, prod_group, total_review, salesrank,
       avg_rating, count(*) AS copies, count(*) OVER (PARTITION BY id_product) AS versions
FROM staged_product
GROUP BY id_product, asin, title, prod_group, total_review, salesrank, avg_rating
