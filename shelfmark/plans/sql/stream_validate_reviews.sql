SELECT row_no, s.id_product, customer,
       CASE WHEN length(customer) > 14 THEN 'long_customer'
            WHEN s.id_product IS NOT NULL AND p.id_product IS NULL THEN 'unknown_product'
            WHEN customer IS NOT NULL AND id_customer IS NULL THEN 'unknown_customer'
            ELSE 'accepted' END AS verdict
FROM staged_review s
LEFT JOIN product p ON p.id_product = s.id_product
LEFT JOIN reviewer ON id_customer = customer
