WITH {{dump}},
paths AS (
    SELECT file_no, record_no,
           string_agg(coalesce(array_to_string(pieces, '|'), ''), chr(10) ORDER BY line_no) AS joined
    FROM dump_path GROUP BY file_no, record_no
),
reviews AS (
    SELECT file_no, record_no, count(*) AS n, string_agg(customer, ' ' ORDER BY line_no) AS joined
    FROM dump_review GROUP BY file_no, record_no
)
SELECT file_no, record_no, id_product,
       coalesce(array_to_string(listing[2:], ' '), '') AS similar_list,
       coalesce(paths.joined, '') AS path_list,
       coalesce(n, 0) AS review_count,
       coalesce(reviews.joined, '') AS customer_list
FROM record
LEFT JOIN paths USING (file_no, record_no)
LEFT JOIN reviews USING (file_no, record_no)
