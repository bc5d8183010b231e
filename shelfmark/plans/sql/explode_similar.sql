WITH {{dump}}
SELECT file_no, record_no, pos, id_product, asin_similar FROM listed
