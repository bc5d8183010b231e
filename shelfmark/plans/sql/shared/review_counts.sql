counted AS (
    SELECT id_product, title, count(id_review) AS quantidade_reviews
    FROM product LEFT JOIN review USING (id_product) GROUP BY id_product, title
)
