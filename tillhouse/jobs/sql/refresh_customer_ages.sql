-- Each customer's age when they last changed, and in 2025.
WITH newest AS (
    SELECT customer_key AS customer_id, (year(timezone('UTC', commit_timestamp)) - year(birthdate))::INT AS old_age,
        (2025 - year(birthdate))::INT AS age
    FROM customer_feed
    WHERE change_type IN ('insert', 'update_postimage')
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY commit_version DESC, change_type DESC) = 1
)
SELECT *,
    CASE WHEN old_age < 18 THEN 'Teens'
        WHEN old_age < 35 THEN 'Young Adults'
        WHEN old_age < 50 THEN 'Middle-Aged Adults'
        ELSE 'Senior Adults' END AS old_age_group,
    CASE WHEN age < 18 THEN 'Teens'
        WHEN age < 35 THEN 'Young Adults'
        WHEN age < 50 THEN 'Middle-Aged Adults'
        ELSE 'Senior Adults' END AS age_group,
    old_age_group <> age_group AS group_changed
FROM newest
