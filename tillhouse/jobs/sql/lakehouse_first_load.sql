-- The size of every table and view after one load of the CSV lines.
WITH split AS (
    SELECT source_file, line_no, line_text,
        regexp_full_match(line_text || ',', '(("([^"\\]|\\["\\])*"|[^,"]*),){16}') AS well_formed,
        [
            nullif(if(field LIKE '"%', regexp_replace(field[2:-2], '\\(["\\])', '\1', 'g'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"\\]|\\["\\])*"|[^,"]*),', 1)
        ] AS f
    FROM transaction_csv
    WHERE line_text <> '' AND line_text <> 'order_id,order_datetime,product_code,name,brand,category,'
        || 'total_quantity,total_amount,address,city,state,country,full_name,marital_status,gender,birthdate'
),
checked AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'shape'
        WHEN f[1] IS NOT NULL AND NOT (regexp_full_match(f[1], '-?\d+') AND try_cast(f[1] AS BIGINT) IS NOT NULL)
            THEN 'order_id'
        WHEN f[2] IS NOT NULL AND NOT (
            regexp_full_match(f[2], '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
            AND f[2] NOT LIKE '0000%' AND try_cast(f[2][:10] AS DATE) IS NOT NULL
        ) THEN 'order_datetime'
        WHEN f[7] IS NOT NULL AND NOT (regexp_full_match(f[7], '-?\d+') AND try_cast(f[7] AS INT) IS NOT NULL)
            THEN 'total_quantity'
        WHEN f[8] IS NOT NULL AND NOT (
            regexp_full_match(f[8], '-?\d+(\.\d+)?') AND coalesce(isfinite(try_cast(f[8] AS FLOAT)), false)
        ) THEN 'total_amount'
        WHEN f[16] IS NOT NULL AND NOT (
            regexp_full_match(f[16], '\d{4}-\d\d-\d\d')
            AND f[16] NOT LIKE '0000%' AND try_cast(f[16] AS DATE) IS NOT NULL
        ) THEN 'birthdate'
    END AS reason
    FROM split
),
landed AS (
    SELECT try_cast(f[1] AS BIGINT) AS order_id,
        timezone('UTC', try_strptime(f[2], '%Y-%m-%d %H:%M:%S')) AS order_datetime,
        f[3] AS product_code, f[4] AS name, f[5] AS brand, f[6] AS category,
        try_cast(f[7] AS INT) AS total_quantity, try_cast(f[8] AS FLOAT) AS total_amount,
        f[9] AS address, f[10] AS city, f[11] AS state, f[12] AS country,
        f[13] AS full_name, f[14] AS marital_status, f[15] AS gender, try_cast(f[16] AS DATE) AS birthdate
    FROM checked
    WHERE reason IS NULL
),
placed AS (
    SELECT *, CASE WHEN 2025 - year(birthdate) < 18 THEN 'Teens'
        WHEN 2025 - year(birthdate) < 35 THEN 'Young Adults'
        WHEN 2025 - year(birthdate) < 50 THEN 'Middle-Aged Adults'
        ELSE 'Senior Adults' END AS age_group
    FROM landed
    WHERE address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
),
sizes (names, row_count) AS (
    SELECT ['transactions_raw', 'fact_order'], count(*) FROM landed
    UNION ALL
    SELECT ['customer_raw', 'dim_customer_raw', 'dim_customers'], count(*)
    FROM (SELECT DISTINCT full_name, marital_status, gender, birthdate FROM landed)
    UNION ALL
    SELECT ['product_raw', 'dim_products_raw', 'dim_products'], count(*)
    FROM (SELECT DISTINCT product_code, name, brand, category FROM landed)
    UNION ALL
    SELECT ['geo_raw', 'dim_geo'], count(*) FROM (SELECT DISTINCT address, city, state, country FROM landed)
    UNION ALL
    SELECT ['view_monthly_sales_summary'], count(*)
    FROM (SELECT DISTINCT country, date_trunc('month', timezone('UTC', order_datetime))::DATE FROM placed)
    UNION ALL
    SELECT ['view_customer_demographic'], count(*)
    FROM (
        SELECT DISTINCT country, age_group, gender
        FROM placed
        WHERE full_name IS NOT NULL AND marital_status IS NOT NULL AND gender IS NOT NULL AND birthdate IS NOT NULL
    )
)
SELECT unnest(names) AS object_name, row_count FROM sizes
