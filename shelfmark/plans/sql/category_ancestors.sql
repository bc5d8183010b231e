WITH RECURSIVE {{category_walks}}
SELECT id_category, reached AS id_ancestor, distance FROM walk WHERE distance > 0
