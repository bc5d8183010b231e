WITH {{dump}}
SELECT asin_similar, count(DISTINCT id_product) AS listed_by, min(pos) AS best_pos,
       EXISTS (FROM product WHERE asin = asin_similar) AS in_catalog
FROM listed
WHERE id_product IS NOT NULL
  AND NOT EXISTS (FROM record WHERE record.id_product IS NOT NULL AND asin = asin_similar)
GROUP BY asin_similar
