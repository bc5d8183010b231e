WITH {{dump}}
SELECT * EXCLUDE (line_no, listing, faulty) FROM record
