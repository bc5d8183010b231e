SELECT prod_group,
       row_number() OVER (PARTITION BY prod_group ORDER BY salesrank, id_product)::INT AS pos,
       id_product, title, salesrank
FROM product WHERE prod_group IS NOT NULL AND salesrank >= 1 QUALIFY pos <= 10
