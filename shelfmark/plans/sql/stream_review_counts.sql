WITH counted AS (
    SELECT id_product,
           (SELECT count(*) FROM review r WHERE r.id_product = p.id_product) AS stored_reviews,
           (SELECT count(*) FROM staged_review r WHERE r.id_product = p.id_product) AS new_reviews
    FROM product p
),
ranked AS (
    SELECT *, stored_reviews + new_reviews AS downloaded,
           row_number() OVER (ORDER BY stored_reviews + new_reviews DESC, id_product)::INT AS pos
    FROM counted
)
SELECT * EXCLUDE (pos), if(pos <= 5, pos, NULL) AS top_pos FROM ranked
