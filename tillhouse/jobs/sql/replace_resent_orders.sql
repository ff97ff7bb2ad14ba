-- Each order in the version that was delivered last.
SELECT source_file, order_id, order_datetime, product_code, total_quantity, total_amount, landed_at
FROM transactions_raw
WHERE order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY source_file, order_id
    ORDER BY landed_at DESC, order_datetime DESC NULLS LAST, total_amount DESC NULLS LAST,
        total_quantity DESC NULLS LAST, product_code DESC NULLS LAST
)
