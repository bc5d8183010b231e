WITH {{dump}}
SELECT row_number() OVER (ORDER BY file_no, line_no)::INT AS pos,
       id_product, asin, title, prod_group, total_review, salesrank, avg_rating
FROM record QUALIFY pos <= 1000
