WITH {{review_counts}}
FROM counted ORDER BY quantidade_reviews DESC, id_product LIMIT 5
