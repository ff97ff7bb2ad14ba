-- The product table at a past time.
SELECT product_key, product_code, name, brand, category, created_at, updated_at, commit_version
FROM product_feed
WHERE change_type <> 'update_preimage' AND commit_timestamp <= TIMESTAMPTZ '2024-10-15 00:00:00+00'
QUALIFY change_type <> 'delete' AND 1 = row_number() OVER (
    PARTITION BY product_key
    ORDER BY commit_version DESC, list_position(['insert', 'update_postimage', 'delete'], change_type) DESC
)
