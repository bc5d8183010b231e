-- csv_line: the lines of the six staging files; cell: the fields of those that are not broken.
layout(file_name, place, field, value_type, max_length, in_key) AS (
    VALUES ('Product.csv', 1, 'id_product', 'id', NULL, true),
           ('Product.csv', 2, 'asin', 'text', 20, false),
           ('Product.csv', 3, 'title', 'text', 500, false),
           ('Product.csv', 4, 'prod_group', 'text', 300, false),
           ('Product.csv', 5, 'total_review', 'integer', NULL, false),
           ('Product.csv', 6, 'salesrank', 'integer', NULL, false),
           ('Product.csv', 7, 'avg_rating', 'number', NULL, false),
           ('Categories.csv', 1, 'id_category', 'id', NULL, true),
           ('Categories.csv', 2, 'category_name', 'text', 100, false),
           ('Categories.csv', 3, 'id_category_father', 'id', NULL, false),
           ('Product_categories.csv', 1, 'id_product', 'id', NULL, true),
           ('Product_categories.csv', 2, 'id_category_son', 'id', NULL, true),
           ('Product_similar.csv', 1, 'id_product', 'id', NULL, true),
           ('Product_similar.csv', 2, 'asin_similar', 'text', 20, true),
           ('Customers.csv', 1, 'id_customer', 'text', 14, true),
           ('Review.csv', 1, 'id_product', 'id', NULL, false),
           ('Review.csv', 2, 'data_review', 'date', NULL, false),
           ('Review.csv', 3, 'customer', 'text', 20, false),
           ('Review.csv', 4, 'rating', 'integer', NULL, false),
           ('Review.csv', 5, 'votes', 'integer', NULL, false),
           ('Review.csv', 6, 'helpful', 'integer', NULL, false)
),
csv_file AS (SELECT file_name, count(*) AS width FROM layout GROUP BY file_name),
csv_line AS MATERIALIZED (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS fields,
           array_to_string(fields, ',') IS DISTINCT FROM line_text OR len(fields) <> width AS broken
    FROM csv_lines JOIN csv_file USING (file_name)
),
cut AS (
    SELECT * EXCLUDE (fields), false AS required,
           nullif(CASE WHEN fields[place] LIKE '"%' THEN replace(fields[place][2:-2], '""', '"')
                       ELSE fields[place] END, '') AS raw_text
    FROM csv_line JOIN layout USING (file_name) WHERE NOT broken
),
{{typed_cells}},
-- Keys compare by value, so integers are spelt in plain form.
readable_cell AS (
    SELECT *, CASE WHEN value_type = 'id' THEN as_id::VARCHAR ELSE raw_text END AS plain
    FROM cell
    QUALIFY count(*) FILTER (problem = 'unreadable')
        OVER (PARTITION BY batch_no, file_name, line_no) = 0
),
csv_row AS MATERIALIZED (
    SELECT batch_no, file_name, line_no, list(plain ORDER BY place) AS fields,
           list(plain ORDER BY place) FILTER (in_key) AS row_key,
           bool_or(in_key AND plain IS NULL) AS null_key, count(problem) > 0 AS too_long
    FROM readable_cell GROUP BY batch_no, file_name, line_no
)
