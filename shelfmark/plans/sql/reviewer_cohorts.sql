WITH dated AS (
    SELECT customer, data_review,
           date_trunc('month', min(data_review) OVER (PARTITION BY customer))::DATE AS cohort_month
    FROM review WHERE customer IS NOT NULL AND data_review IS NOT NULL
),
cohort AS (SELECT cohort_month, count(DISTINCT customer) AS members FROM dated GROUP BY ALL)
SELECT cohort_month, datediff('month', cohort_month, data_review)::INT AS months_since,
       count(DISTINCT customer) AS customers, count(DISTINCT customer) / max(members) AS retention
FROM dated JOIN cohort USING (cohort_month) GROUP BY ALL
