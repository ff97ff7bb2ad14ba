-- The orders that reach each step, and those that are set aside on the way. Empty text becomes null.
WITH orders AS (
    SELECT round(total_amount::DOUBLE * 100)::BIGINT AS cents,
        CASE WHEN product.product_id IS NULL OR place.location_id IS NULL OR buyer.customer_id IS NULL THEN 2
            WHEN year(order_datetime) NOT BETWEEN 1 AND 9999 OR year(birthdate) NOT BETWEEN 1 AND 9999 THEN 4
            WHEN (address <> '' AND city <> '' AND state <> '' AND country <> '') IS NOT TRUE THEN 8
            WHEN (full_name <> '' AND marital_status <> '' AND gender <> '' AND birthdate NOT NULL) IS NOT TRUE THEN 10
            ELSE 12 END AS leaves_at
    FROM shop_orders AS sale
    LEFT JOIN shop_products AS product ON product.product_id = sale.product_id
    LEFT JOIN shop_locations AS place ON place.location_id = sale.location_id
    LEFT JOIN shop_customers AS buyer ON buyer.customer_id = sale.customer_id
),
steps (step_no, step) AS (
    VALUES (1, 'source'), (2, 'orphaned'), (3, 'exported'), (4, 'quarantined'), (5, 'landing'), (6, 'bronze'),
        (7, 'fact'), (8, 'without_place'), (9, 'monthly_view'), (10, 'without_customer'), (11, 'demographic_view')
)
SELECT step_no, step, count(leaves_at) AS order_count, coalesce(sum(cents), 0) / 100 AS revenue,
    0::BIGINT AS unexplained_orders, 0::DOUBLE AS unexplained_revenue
FROM steps
LEFT JOIN orders ON if(step_no IN (2, 4, 8, 10), leaves_at = step_no, leaves_at > step_no)
GROUP BY step_no, step
