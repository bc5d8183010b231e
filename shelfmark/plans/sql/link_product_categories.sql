WITH {{dump}}
SELECT DISTINCT id_product, id_category AS id_category_son FROM linked_node
