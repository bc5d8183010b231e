SELECT id_customer, false AS inserted FROM reviewer
UNION ALL
SELECT DISTINCT customer, true FROM staged_review ANTI JOIN reviewer ON customer = id_customer
WHERE length(customer) <= 14
