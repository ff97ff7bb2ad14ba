-- The difference between the product table at the start and at the end of the last quarter of 2024.
WITH snapshots AS (
    SELECT side, product_key, product_code, name, brand, category
    FROM product_feed
    JOIN (
        VALUES ('old', TIMESTAMPTZ '2024-10-01 00:00:00+00'), ('new', TIMESTAMPTZ '2025-01-01 00:00:00+00')
    ) AS times (side, moment) ON commit_timestamp <= moment
    WHERE change_type <> 'update_preimage'
    QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
        PARTITION BY side, product_key
        ORDER BY commit_version DESC, list_position(['insert', 'update_postimage', 'delete'], change_type) DESC
    )
)
SELECT product_key,
    CASE WHEN o.side IS NULL THEN 'added' WHEN n.side IS NULL THEN 'removed' ELSE 'changed' END AS net_change,
    o.product_code AS old_product_code, n.product_code AS new_product_code, o.name AS old_name, n.name AS new_name,
    o.brand AS old_brand, n.brand AS new_brand, o.category AS old_category, n.category AS new_category
FROM (SELECT * FROM snapshots WHERE side = 'old') AS o
FULL JOIN (SELECT * FROM snapshots WHERE side = 'new') AS n USING (product_key)
WHERE net_change <> 'changed'
    OR [o.product_code, o.name, o.brand, o.category] IS DISTINCT FROM [n.product_code, n.name, n.brand, n.category]
