WITH {{staging}}
SELECT batch_no, file_name, line_no, field, problem, raw_text FROM cell WHERE problem IS NOT NULL
UNION ALL
SELECT batch_no, file_name, line_no, '*', 'broken', line_text FROM csv_line WHERE broken
