-- The CSV lines that are not 16 well-quoted fields of the right types.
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
)
SELECT source_file, line_no, reason, line_text FROM checked WHERE reason IS NOT NULL
