-- The orders whose customer had another value in the extract before the order than in the last extract.
WITH extracts AS (
    SELECT DISTINCT customer_key, extracted_at, [full_name, marital_status, gender, birthdate::VARCHAR] AS held,
        arg_max(held, extracted_at) OVER (PARTITION BY customer_key) AS latest
    FROM customer_extracts
),
compared AS (
    SELECT order_datetime, total_amount, unnest(['full_name', 'marital_status', 'gender', 'birthdate']) AS attribute,
        unnest(held) AS old_value, unnest(latest) AS new_value
    FROM shop_orders
    ASOF JOIN extracts ON customer_key = customer_id AND extracted_at <= order_datetime
)
SELECT date_trunc('month', timezone('UTC', order_datetime))::DATE AS month, attribute, count(*) AS order_count,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM compared
WHERE old_value IS DISTINCT FROM new_value
GROUP BY ALL
