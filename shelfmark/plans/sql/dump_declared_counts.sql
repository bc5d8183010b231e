WITH {{dump}},
held AS (
    FROM record JOIN (
        SELECT file_no, record_no, count(*) FILTER (kind = '|') AS paths,
               count(*) FILTER (kind = 'review') AS reviews
        FROM placed GROUP BY file_no, record_no
    ) USING (file_no, record_no)
),
checked(file_no, record_no, check_name, id_product, declared, counted) AS (
    SELECT file_no, record_no, 'similar', id_product,
           try_cast(regexp_extract(listing[1], '^[+-]?[0-9]+$') AS INT), len(listing) - 1
    FROM held
    UNION ALL
    SELECT file_no, record_no, 'categories', id_product, declared_categories, paths FROM held
    UNION ALL
    SELECT file_no, record_no, 'downloaded', id_product, declared_downloaded, reviews FROM held
    UNION ALL
    SELECT file_no, record_no, 'total', id_product, total_review, reviews FROM held
)
FROM checked WHERE declared <> counted
