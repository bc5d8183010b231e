WITH checked(table_name, rule, column_names, violations) AS (
    SELECT 'product', 'primary_key', 'id_product', count(*)
    FROM (FROM product QUALIFY count(*) OVER (PARTITION BY id_product) > 1
          OR id_product IS NULL)
    UNION ALL
    SELECT 'product', 'unique', 'asin', count(asin)
    FROM (FROM product QUALIFY count(*) OVER (PARTITION BY asin) > 1)
    UNION ALL
    SELECT 'product', 'max_length', 'asin', count(*)
    FROM product WHERE length(asin) > 20
    UNION ALL
    SELECT 'product', 'max_length', 'title', count(*)
    FROM product WHERE length(title) > 500
    UNION ALL
    SELECT 'product', 'max_length', 'prod_group', count(*)
    FROM product WHERE length(prod_group) > 300
    UNION ALL
    SELECT 'categories', 'primary_key', 'id_category', count(*)
    FROM (FROM categories QUALIFY count(*) OVER (PARTITION BY id_category) > 1
          OR id_category IS NULL)
    UNION ALL
    SELECT 'categories', 'foreign_key', 'id_category_father', count(c.id_category_father)
    FROM categories c ANTI JOIN categories p ON c.id_category_father = p.id_category
    UNION ALL
    SELECT 'categories', 'max_length', 'category_name', count(*)
    FROM categories WHERE length(category_name) > 100
    UNION ALL
    SELECT 'customer', 'primary_key', 'id_customer', count(*)
    FROM (FROM reviewer QUALIFY count(*) OVER (PARTITION BY id_customer) > 1
          OR id_customer IS NULL)
    UNION ALL
    SELECT 'customer', 'max_length', 'id_customer', count(*)
    FROM reviewer WHERE length(id_customer) > 14
    UNION ALL
    SELECT 'product_categories', 'primary_key', 'id_product,id_category_son', count(*)
    FROM (FROM product_categories QUALIFY count(*) OVER (PARTITION BY id_product, id_category_son) > 1
          OR id_product IS NULL OR id_category_son IS NULL)
    UNION ALL
    SELECT 'product_categories', 'foreign_key', 'id_product', count(c.id_product)
    FROM product_categories c ANTI JOIN product p ON c.id_product = p.id_product
    UNION ALL
    SELECT 'product_categories', 'foreign_key', 'id_category_son', count(c.id_category_son)
    FROM product_categories c ANTI JOIN categories p ON c.id_category_son = p.id_category
    UNION ALL
    SELECT 'product_similar', 'primary_key', 'id_product,asin_similar', count(*)
    FROM (FROM product_similar QUALIFY count(*) OVER (PARTITION BY id_product, asin_similar) > 1
          OR id_product IS NULL OR asin_similar IS NULL)
    UNION ALL
    SELECT 'product_similar', 'foreign_key', 'id_product', count(c.id_product)
    FROM product_similar c ANTI JOIN product p ON c.id_product = p.id_product
    UNION ALL
    SELECT 'product_similar', 'foreign_key', 'asin_similar', count(c.asin_similar)
    FROM product_similar c ANTI JOIN product p ON c.asin_similar = p.asin
    UNION ALL
    SELECT 'product_similar', 'max_length', 'asin_similar', count(*)
    FROM product_similar WHERE length(asin_similar) > 20
    UNION ALL
    SELECT 'review', 'primary_key', 'id_review', count(*)
    FROM (FROM review QUALIFY count(*) OVER (PARTITION BY id_review) > 1
          OR id_review IS NULL)
    UNION ALL
    SELECT 'review', 'foreign_key', 'id_product', count(c.id_product)
    FROM review c ANTI JOIN product p ON c.id_product = p.id_product
    UNION ALL
    SELECT 'review', 'foreign_key', 'customer', count(c.customer)
    FROM review c ANTI JOIN reviewer p ON c.customer = p.id_customer
    UNION ALL
    SELECT 'review', 'max_length', 'customer', count(*)
    FROM review WHERE length(customer) > 20
)
FROM checked
