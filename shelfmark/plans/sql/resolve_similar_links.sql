WITH {{dump}}
SELECT id_product, asin_similar, min(pos) AS pos FROM listed
WHERE id_product IS NOT NULL
  AND asin_similar IN (SELECT asin FROM record WHERE record.id_product IS NOT NULL)
GROUP BY id_product, asin_similar
