WITH {{links}},
mutual AS (FROM link INTERSECT SELECT dst, src FROM link)
SELECT id_product,
       (SELECT count(*) FROM link WHERE src = id_product) AS links_out,
       (SELECT count(*) FROM link WHERE dst = id_product) AS links_in,
       (SELECT count(*) FROM mutual WHERE src = id_product) AS links_mutual
FROM product
