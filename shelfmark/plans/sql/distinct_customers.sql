SELECT DISTINCT customer AS id_customer FROM review WHERE customer IS NOT NULL
