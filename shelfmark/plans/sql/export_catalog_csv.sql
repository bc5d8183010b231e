WITH written(table_name, column_name) AS (
    SELECT 'product', unnest(['id_product', 'asin', 'title', 'prod_group', 'total_review',
                              'salesrank', 'avg_rating'])
    UNION ALL SELECT 'categories', unnest(['id_category', 'category_name', 'id_category_father'])
    UNION ALL SELECT 'product_categories', unnest(['id_product', 'id_category_son'])
    UNION ALL SELECT 'product_similar', unnest(['id_product', 'asin_similar'])
    UNION ALL SELECT 'reviewer', 'id_customer'
    UNION ALL SELECT 'review', unnest(['id_product', 'data_review', 'customer', 'rating', 'votes',
                                       'helpful'])
),
stored AS (
    SELECT 'product' AS table_name, * FROM product
    UNION ALL BY NAME SELECT 'categories' AS table_name, * FROM categories
    UNION ALL BY NAME SELECT 'product_categories' AS table_name, * FROM product_categories
    UNION ALL BY NAME SELECT 'product_similar' AS table_name, * FROM product_similar
    UNION ALL BY NAME SELECT 'reviewer' AS table_name, * FROM reviewer
    UNION ALL BY NAME SELECT 'review' AS table_name, * FROM review
),
cell AS (
    UNPIVOT (SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM stored)
    ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE content
)
SELECT table_name, column_name, count(content) AS row_count,
       count(*) FILTER (content = '') AS null_count,
       count(DISTINCT nullif(content, '')) AS distinct_count,
       CASE WHEN column_name IN ('asin', 'title', 'prod_group', 'category_name', 'asin_similar',
                                 'id_customer', 'customer')
            THEN coalesce(sum(length(content)), 0)::BIGINT END AS text_chars
FROM written LEFT JOIN cell USING (table_name, column_name) GROUP BY table_name, column_name
