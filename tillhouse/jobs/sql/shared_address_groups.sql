-- The customers connected through locations that each used on two or more dates.
WITH RECURSIVE uses AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY location_id) AS first_user
    FROM shop_orders
    WHERE customer_id IS NOT NULL AND location_id IS NOT NULL
    GROUP BY customer_id, location_id
    HAVING count(DISTINCT timezone('UTC', order_datetime)::DATE) >= 2
),
links (customer_id, other) AS (
    SELECT customer_id, first_user FROM uses
    UNION
    SELECT first_user, customer_id FROM uses
),
reachable AS (
    SELECT customer_id, customer_id AS origin FROM shop_orders WHERE customer_id IS NOT NULL
    UNION
    SELECT other, origin FROM reachable JOIN links USING (customer_id) WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY customer_id
