SELECT row_no, id_product, data_review,
       max(data_review) OVER earlier AS feed_date,
       (max(data_review) OVER earlier - data_review)::INT AS days_behind
FROM staged_review
WINDOW earlier AS (ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY days_behind > 14
