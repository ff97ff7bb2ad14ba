-- The product codes on at least 0.5% of the rows that have one.
SELECT product_code, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM transactions_raw
WHERE product_code IS NOT NULL
GROUP BY product_code
QUALIFY 200 * approx_rows >= total_rows
