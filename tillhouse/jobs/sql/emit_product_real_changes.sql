-- Every write that changes a key, and its pre-image in the commit that replaces it.
WITH writes AS (
    SELECT product_key, product_code, name, brand, category,
        min(extracted_at) OVER (PARTITION BY product_key) AS created_at, extracted_at AS updated_at,
        dense_rank() OVER (ORDER BY extracted_at) AS version
    FROM (SELECT DISTINCT * FROM product_extracts)
    QUALIFY lag((product_code, name, brand, category)) OVER (PARTITION BY product_key ORDER BY extracted_at)
        IS DISTINCT FROM (product_code, name, brand, category)
)
SELECT * EXCLUDE (version), if(updated_at = created_at, 'insert', 'update_postimage') AS change_type,
    version AS commit_version, updated_at AS commit_timestamp
FROM writes
UNION ALL
SELECT * EXCLUDE (version), 'update_preimage', lead(version) OVER later AS replaced_in, lead(updated_at) OVER later
FROM writes
WINDOW later AS (PARTITION BY product_key ORDER BY version)
QUALIFY replaced_in IS NOT NULL
