WITH candidate AS (
    FROM staged_product ANTI JOIN product USING (id_product)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY id_product)
)
SELECT *, false AS inserted FROM product
UNION ALL
SELECT * EXCLUDE (row_no), true FROM candidate c
WHERE NOT EXISTS (FROM product p WHERE p.asin = c.asin)
  AND NOT EXISTS (FROM candidate e WHERE e.asin = c.asin AND e.row_no < c.row_no)
