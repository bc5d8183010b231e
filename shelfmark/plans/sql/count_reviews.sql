SELECT count(*) AS "count" FROM review
