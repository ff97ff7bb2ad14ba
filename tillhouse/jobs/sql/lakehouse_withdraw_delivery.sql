-- Monthly orders and revenue with and without what landed in December 2024.
WITH sales AS (
    SELECT country, date_trunc('month', timezone('UTC', order_datetime))::DATE AS month,
        round(total_amount::DOUBLE * 100)::BIGINT AS cents,
        date_trunc('month', timezone('UTC', landed_at)) <> DATE '2024-12-01' AS stays
    FROM transactions_raw
    WHERE address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
)
SELECT country, month, count(*) AS orders_before, count(*) FILTER (stays) AS orders_after,
    coalesce(sum(cents), 0) / 100 AS revenue_before, coalesce(sum(cents) FILTER (stays), 0) / 100 AS revenue_after
FROM sales
GROUP BY ALL
