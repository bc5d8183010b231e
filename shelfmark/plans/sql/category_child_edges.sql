WITH {{dump}}
SELECT DISTINCT id_category, category_name, id_category_child FROM linked_node
