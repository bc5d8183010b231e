WITH {{product_details}}
SELECT id_product, downloaded, num_similares, num_categorias FROM detailed
