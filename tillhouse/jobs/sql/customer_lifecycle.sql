-- Each month's buyers by when they bought before, and the previous month's that did not come back.
WITH buyers AS (
    SELECT DISTINCT customer_id, date_trunc('month', timezone('UTC', order_datetime))::DATE AS month
    FROM shop_orders
    WHERE customer_id IS NOT NULL
),
calendar AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM buyers
),
months AS (
    SELECT calendar.month, count(buyer.customer_id) AS active,
        count(*) FILTER (buyer.month = first_month) AS new_customers, count(earlier.customer_id) AS retained_customers
    FROM calendar
    LEFT JOIN (SELECT *, min(month) OVER (PARTITION BY customer_id) AS first_month FROM buyers) AS buyer
        ON buyer.month = calendar.month
    LEFT JOIN buyers AS earlier
        ON earlier.customer_id = buyer.customer_id AND earlier.month + INTERVAL 1 MONTH = buyer.month
    GROUP BY calendar.month
)
SELECT month, new_customers, retained_customers, active - new_customers - retained_customers AS reactivated_customers,
    (SELECT count(*) FROM buyers WHERE buyers.month + INTERVAL 1 MONTH = months.month) - retained_customers
        AS lapsed_customers
FROM months
