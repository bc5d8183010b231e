WITH {{product_details}}
FROM detailed WHERE asin = '0473951586'
