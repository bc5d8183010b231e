WITH {{staging}}
SELECT batch_no, file_name, line_no, 'repeated_key' AS problem,
       count(*) OVER (PARTITION BY file_name, row_key) AS group_size
FROM csv_row WHERE row_key IS NOT NULL AND NOT null_key QUALIFY group_size > 1
UNION ALL
SELECT batch_no, file_name, line_no, 'shared_asin',
       count(DISTINCT fields[1]) OVER (PARTITION BY fields[2]) AS ids
FROM csv_row WHERE file_name = 'Product.csv' AND fields[2] IS NOT NULL QUALIFY ids > 1
UNION ALL
SELECT batch_no, file_name, line_no, 'null_key', NULL FROM csv_row WHERE null_key
