{{dump}},
-- What a full load keeps of the dump.
first_record AS (
    FROM record WHERE NOT faulty
    QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY file_no, line_no) = 1
),
loaded_product AS (
    FROM first_record
    QUALIFY asin IS NULL OR row_number() OVER (PARTITION BY asin ORDER BY file_no, line_no) = 1
),
loaded_record AS (FROM record SEMI JOIN loaded_product USING (id_product) WHERE NOT faulty),
loaded_review AS (
    FROM dump_review SEMI JOIN loaded_record USING (file_no, record_no) WHERE NOT faulty
)
