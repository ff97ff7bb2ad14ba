-- The product table after its whole feed.
SELECT product_key, product_code, name, brand, category, updated_at, commit_version
FROM product_feed
WHERE change_type <> 'update_preimage'
QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
    PARTITION BY product_key
    ORDER BY commit_version DESC, list_position(['insert', 'update_postimage', 'delete'], change_type) DESC
)
