-- The stretches in which a customer's attributes stood still.
WITH events AS (
    SELECT *, (full_name, marital_status, gender, birthdate) AS attributes
    FROM customer_feed
    WHERE change_type <> 'update_preimage'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_key, commit_version
        ORDER BY list_position(['insert', 'update_postimage', 'delete'], change_type) DESC
    )
),
boundaries AS (
    SELECT *
    FROM events
    WINDOW earlier AS (PARTITION BY customer_key ORDER BY commit_version)
    QUALIFY 'delete' IN (change_type, lag(change_type, 1, 'delete') OVER earlier)
        OR attributes IS DISTINCT FROM lag(attributes) OVER earlier
)
SELECT customer_key, commit_version AS from_version, full_name, marital_status, gender, birthdate,
    commit_timestamp AS valid_from,
    lead(commit_timestamp) OVER (PARTITION BY customer_key ORDER BY commit_version) AS valid_to,
    valid_to IS NULL AS is_current
FROM boundaries
QUALIFY change_type <> 'delete'
