WITH {{links}},
{{audiences}},
either AS (
    SELECT src, dst, customer, count(*) AS sides
    FROM (SELECT *, unnest([src, dst]) AS id_product FROM link) JOIN audience USING (id_product)
    GROUP BY ALL
)
SELECT src AS id_product, dst AS id_similar, count(*) FILTER (sides = 2) AS shared_customers,
       count(*) FILTER (sides = 2) / nullif(count(customer), 0) AS jaccard
FROM link LEFT JOIN either USING (src, dst) GROUP BY src, dst
