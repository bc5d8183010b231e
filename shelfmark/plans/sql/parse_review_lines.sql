WITH {{dump}}
SELECT file_no, line_no, * EXCLUDE (file_no, line_no) FROM dump_review
