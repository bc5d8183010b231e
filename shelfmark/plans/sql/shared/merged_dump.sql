{{dump}},
-- The products after merging the dump into the stored tables, and the reviews that are new.
sound AS (FROM record WHERE NOT faulty),
candidate AS (
    FROM sound ANTI JOIN product USING (id_product)
    QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY file_no, line_no) = 1
),
merged AS (
    SELECT id_product, asin, title, false AS inserted FROM product
    UNION ALL
    SELECT id_product, asin, title, true FROM candidate ANTI JOIN product USING (asin)
    QUALIFY asin IS NULL OR row_number() OVER (PARTITION BY asin ORDER BY file_no, line_no) = 1
),
unseen AS (
    SELECT id_product, data_review, customer, rating
    FROM dump_review SEMI JOIN sound USING (file_no, record_no) WHERE NOT faulty
    EXCEPT
    SELECT id_product, data_review, customer, rating FROM review
)
