SELECT count(*) AS total_de_produtos FROM product
