WITH {{dump}}
SELECT file_no, record_no, id_product, total_review, declared_downloaded, avg_rating
FROM record SEMI JOIN (FROM placed WHERE kind = 'reviews:') USING (file_no, record_no)
