WITH paused AS (
    SELECT customer, data_review,
           data_review - lag(data_review) OVER (PARTITION BY customer ORDER BY data_review) AS pause
    FROM staged_review WHERE customer IS NOT NULL AND data_review IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 2) OVER (PARTITION BY customer ORDER BY data_review) AS spree
    FROM paused
)
SELECT customer, min(data_review) AS first_day, max(data_review) AS last_day, count(*) AS reviews
FROM numbered GROUP BY customer, spree
