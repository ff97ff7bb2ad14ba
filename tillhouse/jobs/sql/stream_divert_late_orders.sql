-- Daily totals, with orders over 45 days behind the earlier deliveries counted as late.
WITH deliveries AS (
    SELECT landed_at,
        (SELECT max(order_datetime) FROM transactions_raw AS earlier WHERE earlier.landed_at < delivery.landed_at)
            AS newest_before
    FROM (SELECT DISTINCT landed_at FROM transactions_raw) AS delivery
),
timed AS (
    SELECT *, coalesce(order_datetime < newest_before - 45 * INTERVAL 24 HOURS, false) AS is_late
    FROM transactions_raw
    JOIN deliveries USING (landed_at)
    WHERE order_datetime IS NOT NULL
)
SELECT timezone('UTC', order_datetime)::DATE AS order_date, count(*) FILTER (NOT is_late) AS on_time_rows,
    count(*) FILTER (is_late) AS late_rows,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT) FILTER (NOT is_late), 0) / 100 AS revenue
FROM timed
GROUP BY ALL
