WITH RECURSIVE {{links}},
edge AS (FROM link UNION SELECT dst, src FROM link UNION SELECT id_product, id_product FROM product),
{{components}}
SELECT node AS id_product, lowest AS id_component,
       count(*) OVER (PARTITION BY lowest) AS component_size
FROM component
