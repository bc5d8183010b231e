SELECT id_review, min(id_review) OVER alike AS id_original, id_product, count(*) OVER alike AS copies
FROM review
WINDOW alike AS (PARTITION BY id_product, data_review, customer, rating, votes, helpful)
QUALIFY id_review > id_original
