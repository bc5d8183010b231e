WITH {{links}},
filed AS (
    SELECT DISTINCT id_product, categories.*
    FROM product_categories JOIN categories ON id_category = id_category_son
),
leaves AS (
    SELECT id_product,
           string_agg(concat(category_name, '[', id_category, ']'), '|' ORDER BY id_category) AS names
    FROM filed
    WHERE NOT EXISTS (
        FROM filed child
        WHERE child.id_product = filed.id_product AND child.id_category_father = filed.id_category
          AND child.id_category <> filed.id_category)
    GROUP BY id_product
),
similars AS (SELECT src AS id_product, string_agg(dst, ' ' ORDER BY dst) AS ids FROM link GROUP BY src),
placed AS (
    SELECT id_product, title, id_review, helpful,
           row_number() OVER (
               PARTITION BY id_product ORDER BY data_review DESC NULLS LAST, id_review) - 1 AS place
    FROM product LEFT JOIN review USING (id_product)
),
paged AS (
    SELECT id_product, title, CAST(place // 50 + 1 AS INTEGER) AS page_no,
           coalesce(string_agg(id_review, ' ' ORDER BY place), '') AS review_list,
           CAST(coalesce(sum(helpful), 0) AS BIGINT) AS helpful_votes
    FROM placed GROUP BY ALL
)
SELECT id_product, page_no, max(page_no) OVER (PARTITION BY id_product) AS page_count, title,
       coalesce(names, '') AS leaf_list, coalesce(ids, '') AS similar_list, review_list, helpful_votes
FROM paged LEFT JOIN leaves USING (id_product) LEFT JOIN similars USING (id_product)
