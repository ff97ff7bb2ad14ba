-- The customer records connected by a name, or by a first name and an address.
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
)
SELECT *, count(*) OVER (PARTITION BY birthdate, group_name) AS group_size FROM records
