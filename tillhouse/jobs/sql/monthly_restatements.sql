-- What each delivery adds to a month that an earlier delivery has orders for.
WITH additions AS (
    SELECT date_trunc('month', timezone('UTC', order_datetime))::DATE AS month, landed_at, count(*) AS orders_added,
        coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) AS cents
    FROM transactions_raw
    WHERE order_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT added.month, added.landed_at, added.orders_added,
    sum(earlier.cents) / 100 AS revenue_before, added.cents / 100 AS revenue_added,
    round(10000 * added.cents / nullif(sum(earlier.cents), 0))::BIGINT / 100 AS change_pct
FROM additions AS added
JOIN additions AS earlier ON earlier.month = added.month AND earlier.landed_at < added.landed_at
GROUP BY added.month, added.landed_at, added.orders_added, added.cents
