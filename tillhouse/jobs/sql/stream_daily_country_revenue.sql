-- Orders, units and revenue per date and country.
SELECT timezone('UTC', order_datetime)::DATE AS order_date, country, count(*) AS order_count,
    coalesce(sum(total_quantity), 0)::BIGINT AS units,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM transactions_raw
WHERE order_datetime IS NOT NULL
GROUP BY ALL
