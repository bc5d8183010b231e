WITH {{links}}
SELECT s.prod_group AS from_group, t.prod_group AS to_group, count(*) AS links,
       count(*) / sum(count(*)) OVER (PARTITION BY s.prod_group) AS link_share
FROM link JOIN product s ON s.id_product = src JOIN product t ON t.id_product = dst
GROUP BY s.prod_group, t.prod_group
