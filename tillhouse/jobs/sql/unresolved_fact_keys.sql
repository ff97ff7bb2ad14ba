-- Monthly orders and revenue by the keys that cannot be resolved.
SELECT date_trunc('month', timezone('UTC', order_datetime))::DATE AS month,
    product_code IS NULL OR name IS NULL OR brand IS NULL OR category IS NULL AS no_product,
    full_name IS NULL OR marital_status IS NULL OR gender IS NULL OR birthdate IS NULL AS no_customer,
    address IS NULL OR city IS NULL OR state IS NULL OR country IS NULL AS no_geo,
    count(*) AS order_count, coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM transactions_raw
GROUP BY ALL
