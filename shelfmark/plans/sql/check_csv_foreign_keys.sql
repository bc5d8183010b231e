WITH {{staging}},
foreign_key(file_name, field, parent_file, parent_field) AS (
    VALUES ('Categories.csv', 'id_category_father', 'Categories.csv', 'id_category'),
           ('Product_categories.csv', 'id_product', 'Product.csv', 'id_product'),
           ('Product_categories.csv', 'id_category_son', 'Categories.csv', 'id_category'),
           ('Product_similar.csv', 'id_product', 'Product.csv', 'id_product'),
           ('Product_similar.csv', 'asin_similar', 'Product.csv', 'asin'),
           ('Review.csv', 'id_product', 'Product.csv', 'id_product'),
           ('Review.csv', 'customer', 'Customers.csv', 'id_customer')
)
SELECT batch_no, file_name, line_no, field, plain AS missing_value
FROM readable_cell child JOIN foreign_key USING (file_name, field)
WHERE plain IS NOT NULL AND NOT EXISTS (
    FROM readable_cell parent
    WHERE parent.file_name = parent_file AND parent.field = parent_field
      AND parent.plain = child.plain
)
