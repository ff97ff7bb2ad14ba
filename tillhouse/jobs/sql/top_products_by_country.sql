-- The ten products with the most revenue in each country and month.
WITH sales AS (
    SELECT country, date_trunc('month', timezone('UTC', order_datetime))::DATE AS month, product_id, name,
        count(*) AS order_count, coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
    FROM shop_orders
    JOIN shop_locations USING (location_id)
    JOIN shop_products USING (product_id)
    GROUP BY ALL
)
SELECT country, month,
    (row_number() OVER (PARTITION BY country, month ORDER BY revenue DESC, product_id))::INT AS sales_rank,
    product_id, name, order_count, revenue
FROM sales
QUALIFY sales_rank <= 10
