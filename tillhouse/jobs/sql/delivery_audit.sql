-- The repeated, resent, late and future rows of each delivered file.
SELECT source_file, landed_at, count(*) AS row_count, count(*) - count(DISTINCT whole_row) AS repeated_rows,
    count(order_id) FILTER (landed_at > first_landed_at) AS resent_rows,
    count(*) FILTER (
        timezone('UTC', order_datetime) < date_trunc('month', timezone('UTC', landed_at)) - INTERVAL 1 MONTH
    ) AS late_rows,
    count(*) FILTER (order_datetime > landed_at) AS future_rows,
    count(DISTINCT timezone('UTC', order_datetime)::DATE) AS order_dates
FROM (
    SELECT *, delivered AS whole_row, min(landed_at) OVER (PARTITION BY source_file, order_id) AS first_landed_at
    FROM transactions_raw AS delivered
)
GROUP BY ALL
