-- Each key's newest insert or post-image from a given time on.
SELECT customer_key, full_name, marital_status, gender, birthdate, updated_at, commit_version,
    count(DISTINCT commit_version) OVER (PARTITION BY customer_key) AS versions_read
FROM customer_feed
WHERE change_type IN ('insert', 'update_postimage') AND commit_timestamp >= TIMESTAMPTZ '2024-12-01 04:17:28+00'
QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY commit_version DESC, change_type DESC) = 1
