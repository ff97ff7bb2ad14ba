-- Monthly country totals over all deliveries at once.
SELECT country, date_trunc('month', timezone('UTC', order_datetime))::DATE AS month, count(*) AS order_count,
    count(DISTINCT (full_name, marital_status, gender, birthdate)) FILTER (
        full_name IS NOT NULL AND marital_status IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL
    ) AS customer_count,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue, max(landed_at) AS last_landed_at
FROM transactions_raw
GROUP BY ALL
