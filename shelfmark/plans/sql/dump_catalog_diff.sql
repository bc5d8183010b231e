WITH {{dump}},
crawled AS (
    FROM record WHERE id_product IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_product ORDER BY file_no, line_no) = 1
),
compared AS (
    SELECT coalesce(c.id_product, p.id_product) AS id_product,
           concat_ws(',',
               if(c.asin IS DISTINCT FROM p.asin, 'asin', NULL),
               if(c.title IS DISTINCT FROM p.title, 'title', NULL),
               if(c.prod_group IS DISTINCT FROM p.prod_group, 'prod_group', NULL),
               if(c.total_review IS DISTINCT FROM p.total_review, 'total_review', NULL),
               if(c.salesrank IS DISTINCT FROM p.salesrank, 'salesrank', NULL),
               if(c.avg_rating IS DISTINCT FROM p.avg_rating, 'avg_rating', NULL)) AS differing,
           CASE WHEN p.id_product IS NULL THEN 'new' WHEN c.id_product IS NULL THEN 'missing'
                WHEN differing <> '' THEN 'changed' ELSE 'same' END AS status
    FROM crawled c FULL JOIN product p ON c.id_product = p.id_product
)
SELECT id_product, status, if(status = 'changed', differing, NULL) AS changed_fields FROM compared
