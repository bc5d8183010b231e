WITH RECURSIVE {{staging}},
sound AS (
    SELECT *,
           row_key IS NULL OR 1 = row_number()
               OVER (PARTITION BY file_name, row_key ORDER BY batch_no, line_no) AS kept
    FROM csv_row WHERE NOT null_key AND NOT too_long
),
good_product AS (
    SELECT fields[1] AS id, fields[2] AS asin FROM sound WHERE kept AND file_name = 'Product.csv'
    QUALIFY asin IS NULL OR row_number() OVER (PARTITION BY asin ORDER BY batch_no, line_no) = 1
),
kept_category AS (
    SELECT fields[1] AS id, fields[3] AS father
    FROM sound WHERE kept AND file_name = 'Categories.csv'
),
hanging(id) AS (
    SELECT id FROM kept_category WHERE father NOT IN (SELECT id FROM kept_category)
    UNION
    SELECT child.id FROM kept_category child JOIN hanging ON child.father = hanging.id
),
good_category AS (SELECT id FROM kept_category EXCEPT FROM hanging),
good_customer AS (SELECT fields[1] FROM sound WHERE file_name = 'Customers.csv'),
outcome AS (
    SELECT file_name, kept,
           kept AND CASE file_name
               WHEN 'Product.csv' THEN fields[1] IN (SELECT id FROM good_product)
               WHEN 'Categories.csv' THEN fields[1] IN (FROM good_category)
               WHEN 'Customers.csv' THEN true
               WHEN 'Product_categories.csv' THEN fields[1] IN (SELECT id FROM good_product)
                   AND fields[2] IN (FROM good_category)
               WHEN 'Product_similar.csv' THEN fields[1] IN (SELECT id FROM good_product)
                   AND fields[2] IN (SELECT asin FROM good_product)
               ELSE (fields[1] IS NULL OR fields[1] IN (SELECT id FROM good_product))
                   AND (fields[3] IS NULL OR fields[3] IN (FROM good_customer))
           END AS good
    FROM sound
),
totals AS (
    SELECT file_name,
           (SELECT count(*) FROM csv_line l WHERE l.file_name = f.file_name) AS line_count,
           (SELECT count(*) FROM outcome o WHERE o.file_name = f.file_name AND good) AS loaded,
           (SELECT count(*) FROM outcome o WHERE o.file_name = f.file_name AND NOT kept) AS ignored
    FROM csv_file f
)
SELECT *, line_count - loaded - ignored AS rejected FROM totals
