-- Monthly revenue by the category that a product had when it was ordered.
WITH credited AS (
    SELECT order_datetime, total_amount, coalesce(change_type <> 'delete', false) AS matched, category
    FROM shop_orders
    LEFT JOIN product_feed
        ON product_key = product_id AND commit_timestamp <= order_datetime AND change_type <> 'update_preimage'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id
        ORDER BY commit_version DESC, list_position(['insert', 'update_postimage', 'delete'], change_type) DESC
    )
)
SELECT date_trunc('month', timezone('UTC', order_datetime))::DATE AS month, matched,
    if(matched, category, NULL) AS category, count(*) AS order_count,
    coalesce(sum(round(total_amount::DOUBLE * 100)::BIGINT), 0) / 100 AS revenue
FROM credited
GROUP BY ALL
