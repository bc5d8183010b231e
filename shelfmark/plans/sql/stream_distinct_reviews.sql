SELECT * EXCLUDE (row_no) FROM staged_review EXCEPT SELECT * EXCLUDE (id_review) FROM review
