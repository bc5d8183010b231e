WITH {{dump}}
SELECT DISTINCT l.id_product, asin_similar
FROM listed l JOIN record r ON r.asin = l.asin_similar
WHERE l.id_product IS NOT NULL AND r.id_product IS NOT NULL
  AND (r.file_no, r.record_no) <= (l.file_no, l.record_no)
