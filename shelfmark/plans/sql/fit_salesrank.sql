WITH point AS (
    SELECT prod_group, ln(1 + count(id_review)) AS x, ln(salesrank) AS y
    FROM product LEFT JOIN review USING (id_product)
    WHERE prod_group IS NOT NULL AND salesrank >= 1 GROUP BY id_product, prod_group, salesrank
)
SELECT prod_group, count(*) AS products, regr_slope(y, x) AS slope,
       regr_intercept(y, x) AS intercept, corr(y, x) ** 2 AS r_squared
FROM point GROUP BY prod_group HAVING count(DISTINCT x) > 1 AND count(DISTINCT y) > 1
