WITH {{dump}},
kept AS (FROM record WHERE id_product IS NOT NULL),
kept_review AS (FROM dump_review WHERE id_product IS NOT NULL),
staged(file_name, row_count, null_fields, text_chars) AS (
    SELECT 'Product.csv', count(*),
           6 * count(*) - count(asin) - count(title) - count(prod_group) - count(total_review)
               - count(salesrank) - count(avg_rating),
           sum(length(concat(asin, title, prod_group)))
    FROM kept
    UNION ALL
    SELECT 'Categories.csv', count(*),
           2 * count(*) - count(category_name) - count(id_category_father),
           sum(length(category_name))
    FROM (SELECT DISTINCT id_category, category_name, id_category_father FROM linked_node)
    UNION ALL
    SELECT 'Product_categories.csv', count(DISTINCT (id_product, id_category)), 0, 0
    FROM linked_node
    UNION ALL
    SELECT 'Product_similar.csv', count(*), 0, sum(length(asin_similar))
    FROM listed WHERE id_product IS NOT NULL AND asin_similar IN (SELECT asin FROM kept)
    UNION ALL
    SELECT 'Review.csv', count(*),
           5 * count(*) - count(data_review) - count(customer) - count(rating) - count(votes)
               - count(helpful),
           sum(length(customer))
    FROM kept_review
    UNION ALL
    SELECT 'Customers.csv', count(customer), 0, sum(length(customer))
    FROM (SELECT DISTINCT customer FROM kept_review)
)
SELECT file_name, row_count, null_fields, coalesce(text_chars, 0)::BIGINT AS text_chars FROM staged
