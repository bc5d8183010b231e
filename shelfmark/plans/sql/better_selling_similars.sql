WITH {{links}}
SELECT src AS id_product, dst AS id_similar,
       row_number() OVER (PARTITION BY src ORDER BY t.salesrank, dst)::INT AS pos,
       s.salesrank, t.title AS similar_title, t.salesrank AS similar_salesrank
FROM link JOIN product s ON s.id_product = src JOIN product t ON t.id_product = dst
WHERE t.salesrank >= 1 AND t.salesrank < s.salesrank
