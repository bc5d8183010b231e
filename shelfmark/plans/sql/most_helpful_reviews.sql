SELECT id_product, if(rating >= 4, 'favourable', 'critical') AS side,
       row_number() OVER (PARTITION BY id_product, rating >= 4
                          ORDER BY helpful DESC NULLS LAST, id_review)::INT AS pos,
       id_review, customer, rating, helpful
FROM review WHERE id_product IS NOT NULL AND rating BETWEEN 1 AND 5 QUALIFY pos <= 5
