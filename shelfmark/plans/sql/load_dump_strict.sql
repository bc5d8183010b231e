WITH {{dump}},
clash AS (
    SELECT file_no FROM record WHERE asin IS NOT NULL
    GROUP BY file_no, asin HAVING count(DISTINCT id_product) > 1
),
checked AS (
    SELECT file_no,
           (SELECT count(*) FROM record r WHERE r.file_no = f.file_no) AS record_count,
           (SELECT count(*) FROM fault r WHERE r.file_no = f.file_no) AS fault_count,
           (SELECT count(*) FROM clash r WHERE r.file_no = f.file_no) AS asin_clashes,
           (SELECT count(DISTINCT id_product) FROM record r WHERE r.file_no = f.file_no) AS ids,
           (SELECT count(*) FROM dump_review r WHERE r.file_no = f.file_no) AS review_lines
    FROM (SELECT DISTINCT file_no FROM dump_lines) f
)
SELECT file_no, record_count, fault_count, asin_clashes, fault_count + asin_clashes = 0 AS loaded,
       if(loaded, ids, 0) AS products, if(loaded, review_lines, 0) AS reviews
FROM checked
