WITH {{dump_lines}}
SELECT file_no, record_no, count(*) AS line_count,
       string_agg(placed.body, chr(10) ORDER BY line_no) AS body
FROM placed WHERE placed.body <> '' GROUP BY file_no, record_no
