-- The customer dimension after one run in 2024 and one in 2025.
WITH upserts AS (
    SELECT * FROM customer_feed WHERE change_type IN ('insert', 'update_postimage')
),
first_run AS (
    SELECT *, 2024 AS run_year
    FROM upserts
    WHERE commit_timestamp < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY customer_key ORDER BY commit_version DESC, change_type DESC) = 1
),
written AS (
    SELECT * FROM first_run
    UNION ALL
    SELECT *, 2025 FROM upserts WHERE commit_timestamp >= ALL (SELECT updated_at FROM first_run)
),
dimension AS (
    SELECT *
    FROM written
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_key ORDER BY run_year DESC, commit_version DESC, change_type DESC
    )
)
SELECT customer_key AS customer_id, string_split(full_name, ' ')[1] AS first_name,
    string_split(full_name, ' ')[2] AS last_name, marital_status, gender, birthdate,
    (run_year - year(birthdate))::INT AS age,
    CASE WHEN age < 18 THEN 'Teens'
        WHEN age < 35 THEN 'Young Adults'
        WHEN age < 50 THEN 'Middle-Aged Adults'
        ELSE 'Senior Adults' END AS age_group,
    updated_at
FROM dimension
