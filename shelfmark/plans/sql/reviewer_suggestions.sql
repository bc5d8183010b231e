WITH {{links}}
SELECT customer,
       row_number() OVER (PARTITION BY customer ORDER BY count(DISTINCT src) DESC, dst)::INT AS pos,
       dst AS id_product, count(DISTINCT src) AS score
FROM review liked JOIN link ON liked.id_product = src
WHERE customer IS NOT NULL AND rating IN (4, 5)
  AND NOT EXISTS (FROM review seen WHERE seen.customer = liked.customer AND seen.id_product = dst)
GROUP BY customer, dst QUALIFY pos <= 3
