WITH {{dump}}
SELECT row_number() OVER (ORDER BY file_no, line_no) AS id_review,
       id_product, data_review, customer, rating, votes, helpful
FROM dump_review WHERE id_product IS NOT NULL AND NOT faulty
