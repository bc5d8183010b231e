SELECT (SELECT coalesce(max(id_review), 0) FROM review) + row_number() OVER (ORDER BY row_no)
           AS id_review,
       * EXCLUDE (row_no)
FROM staged_review
WHERE (id_product IS NULL OR id_product IN (SELECT id_product FROM product))
  AND coalesce(length(customer), 0) <= 14
