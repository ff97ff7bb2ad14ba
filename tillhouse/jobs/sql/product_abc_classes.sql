-- The products ranked by revenue, with their cumulative share and class.
WITH products AS (
    SELECT product_id, sum(round(total_amount::DOUBLE * 100)::BIGINT) AS cents
    FROM shop_orders
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING cents > 0
),
ranked AS (
    SELECT *, row_number() OVER best_first AS sales_rank, sum(cents) OVER best_first AS so_far,
        sum(cents) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY cents DESC, product_id)
)
SELECT product_id, cents / 100 AS revenue, sales_rank, so_far / total AS cumulative_share,
    CASE WHEN 100 * (so_far - cents) < 80 * total THEN 'A'
        WHEN 100 * (so_far - cents) < 95 * total THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
