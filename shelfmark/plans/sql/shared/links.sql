link AS MATERIALIZED (
    SELECT DISTINCT source.id_product AS src, target.id_product AS dst
    FROM product_similar
    JOIN product source USING (id_product)
    JOIN product target ON target.asin = asin_similar AND target.id_product <> source.id_product
)
