WITH {{review_counts}}
SELECT row_number() OVER (ORDER BY quantidade_reviews DESC, id_product) AS pos,
       id_product, nullif(title, '') AS title, quantidade_reviews
FROM counted
