WITH {{staging}}
SELECT batch_no,
       max(as_id) FILTER (field = 'id_product') AS id_product,
       max(raw_text) FILTER (field = 'asin') AS asin,
       max(raw_text) FILTER (field = 'title') AS title,
       max(raw_text) FILTER (field = 'prod_group') AS prod_group,
       max(as_integer) FILTER (field = 'total_review') AS total_review,
       max(as_integer) FILTER (field = 'salesrank') AS salesrank,
       max(as_number) FILTER (field = 'avg_rating') AS avg_rating
FROM readable_cell WHERE file_name = 'Product.csv' GROUP BY batch_no, line_no
