-- One row per group of linked customer records, with its most used name and gender and its latest status.
WITH RECURSIVE sightings AS (
    SELECT DISTINCT full_name, marital_status, gender, birthdate, address,
        regexp_replace(trim(lower(full_name), ' '), ' +', ' ', 'g') AS clean_name
    FROM transactions_raw
    WHERE birthdate IS NOT NULL AND clean_name <> ''
),
links AS (
    SELECT DISTINCT birthdate, a.clean_name, b.clean_name AS other
    FROM sightings AS a
    JOIN sightings AS b USING (birthdate, address)
    WHERE address <> '' AND split_part(a.clean_name, ' ', 1) = split_part(b.clean_name, ' ', 1)
),
reachable AS (
    SELECT birthdate, clean_name, clean_name AS origin FROM sightings
    UNION
    SELECT birthdate, other, origin FROM reachable JOIN links USING (birthdate, clean_name)
),
records AS (
    SELECT full_name, marital_status, gender, birthdate, min(origin) AS group_name
    FROM sightings
    JOIN reachable USING (birthdate, clean_name)
    GROUP BY ALL
),
usage AS (
    SELECT records.*, count(*) AS orders, sum(round(total_amount::DOUBLE * 100)::BIGINT) AS cents,
        max(order_datetime) AS last_order_at
    FROM records
    JOIN transactions_raw AS sale ON sale.full_name = records.full_name AND sale.birthdate = records.birthdate
        AND sale.marital_status IS NOT DISTINCT FROM records.marital_status
        AND sale.gender IS NOT DISTINCT FROM records.gender
    GROUP BY ALL
)
SELECT birthdate, group_name,
    first(full_name ORDER BY orders DESC, full_name DESC) AS full_name,
    any_value(marital_status ORDER BY last_order_at DESC NULLS LAST, marital_status DESC) AS marital_status,
    any_value(gender ORDER BY orders DESC, gender DESC) AS gender,
    count(*) AS record_count, sum(orders)::BIGINT AS order_count, coalesce(sum(cents), 0) / 100 AS revenue
FROM usage
GROUP BY birthdate, group_name
