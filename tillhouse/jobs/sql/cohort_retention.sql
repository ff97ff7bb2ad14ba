-- The buyers of each monthly cohort in each later month.
WITH sales AS (
    SELECT customer_id, total_amount, date_trunc('month', timezone('UTC', order_datetime))::DATE AS month,
        min(month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM shop_orders
    WHERE customer_id IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, count(DISTINCT customer_id) / cohort_size AS retention,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM sales
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
