{{dump_lines}},
-- cell: every value that the grammar cuts out of a line that counts, typed and checked.
rule(kind, field, token, value_type, max_length, required) AS (
    VALUES ('Id:', 'id_product', NULL, 'id', NULL, true),
           ('ASIN:', 'asin', NULL, 'text', 20, false),
           ('title:', 'title', NULL, 'text', 500, false),
           ('group:', 'prod_group', NULL, 'text', 300, false),
           ('salesrank:', 'salesrank', NULL, 'integer', NULL, false),
           ('similar:', 'listing', NULL, 'text', NULL, false),
           ('categories:', 'declared_categories', NULL, 'text', NULL, false),
           ('reviews:', 'total_review', 3, 'integer', NULL, true),
           ('reviews:', 'declared_downloaded', 5, 'text', NULL, false),
           ('reviews:', 'avg_rating', 8, 'number', NULL, true),
           ('review', 'data_review', 1, 'date', NULL, true),
           ('review', 'customer', 3, 'text', 14, true),
           ('review', 'rating', 5, 'integer', NULL, true),
           ('review', 'votes', 7, 'integer', NULL, true),
           ('review', 'helpful', 9, 'integer', NULL, true)
),
cut AS (
    SELECT *,
           nullif(CASE
               WHEN token IS NOT NULL THEN regexp_extract_all(body, '[^ ]+')[token]
               ELSE regexp_replace(
                   CASE WHEN field = 'title' THEN body[7:] ELSE split_part(body, ':', 2) END,
                   '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
           END, '') AS raw_text
    FROM placed JOIN rule USING (kind)
    QUALIFY kind = 'review' OR line_no = max(line_no) OVER (PARTITION BY file_no, record_no, kind)
),
{{typed_cells}},
record AS MATERIALIZED (
    SELECT file_no, record_no, min(line_no) AS line_no,
           max(as_id) FILTER (field = 'id_product') AS id_product,
           max(raw_text) FILTER (field = 'asin') AS asin,
           max(raw_text) FILTER (field = 'title') AS title,
           max(raw_text) FILTER (field = 'prod_group') AS prod_group,
           max(as_integer) FILTER (field = 'total_review') AS total_review,
           max(as_integer) FILTER (field = 'salesrank') AS salesrank,
           max(as_number) FILTER (field = 'avg_rating') AS avg_rating,
           max(as_integer) FILTER (field = 'declared_categories') AS declared_categories,
           max(as_integer) FILTER (field = 'declared_downloaded') AS declared_downloaded,
           regexp_extract_all(coalesce(max(raw_text) FILTER (field = 'listing'), ''), '[^ ]+')
               AS listing,
           count(problem) > 0 AS faulty
    FROM cell WHERE kind <> 'review' GROUP BY file_no, record_no
),
dump_review AS (
    SELECT file_no, record_no, cell.line_no, id_product,
           max(as_date) FILTER (field = 'data_review') AS data_review,
           max(raw_text) FILTER (field = 'customer') AS customer,
           max(as_integer) FILTER (field = 'rating') AS rating,
           max(as_integer) FILTER (field = 'votes') AS votes,
           max(as_integer) FILTER (field = 'helpful') AS helpful,
           count(problem) > 0 AS faulty
    FROM cell JOIN record USING (file_no, record_no)
    WHERE kind = 'review' GROUP BY file_no, record_no, cell.line_no, id_product
),
listed AS (
    SELECT file_no, record_no, id_product, unnest(listing[2:]) AS asin_similar,
           generate_subscripts(listing[2:], 1)::INT AS pos
    FROM record
),
dump_path AS (
    SELECT file_no, record_no, placed.line_no, id_product,
           (row_number() OVER (PARTITION BY file_no, record_no ORDER BY placed.line_no) - 1)::INT
               AS path_pos,
           [piece FOR piece IN [
               regexp_replace(part, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
               FOR part IN string_split(body, '|')
           ] IF piece <> ''] AS pieces
    FROM placed JOIN record USING (file_no, record_no) WHERE kind = '|'
),
piece AS (
    SELECT * EXCLUDE (pieces), unnest(pieces) AS piece_text,
           (generate_subscripts(pieces, 1) - 1)::INT AS depth
    FROM dump_path
),
node AS (
    SELECT *,
           try_cast(regexp_extract(trim(string_split(piece_text, '[')[-1], ']'),
                                   '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id_category,
           nullif(regexp_replace(split_part(piece_text, '[', 1), '[\t-\r\x85\pZ]+$', ''), '')
               AS category_name
    FROM piece WHERE id_category IS NOT NULL
),
linked_node AS (
    SELECT *, lag(id_category) OVER along AS id_category_father,
           lead(id_category) OVER along AS id_category_child
    FROM node WHERE id_product IS NOT NULL
    WINDOW along AS (PARTITION BY file_no, line_no ORDER BY depth)
),
fault AS (
    SELECT file_no, line_no, field, problem, raw_text FROM cell WHERE problem IS NOT NULL
    UNION ALL
    SELECT file_no, line_no, 'category_name', 'too_long', category_name
    FROM node WHERE length(category_name) > 100
)
