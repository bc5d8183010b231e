-- component: each node of the symmetric table edge, with the lowest node that it is connected to.
component(node, lowest) USING KEY (node) AS (
    SELECT DISTINCT src, src FROM edge
    UNION ALL
    SELECT dst, min(sender.lowest)
    FROM component sender
    JOIN edge ON src = sender.node
    JOIN recurring.component receiver ON receiver.node = dst AND sender.lowest < receiver.lowest
    GROUP BY dst
)
