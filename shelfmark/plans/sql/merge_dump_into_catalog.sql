WITH {{merged_dump}}
SELECT id_product, title, inserted,
       (SELECT count(*) FROM review r WHERE r.id_product = m.id_product) AS reviews_before,
       (SELECT count(*) FROM unseen r WHERE r.id_product = m.id_product) AS reviews_added
FROM merged m
