-- The steps of the customer feed that lack a row or contradict the step before.
WITH steps AS (
    SELECT customer_key, commit_version,
        first(image) FILTER (change_type = 'insert') AS inserted,
        first(image) FILTER (change_type = 'update_preimage') AS pre,
        first(image) FILTER (change_type = 'update_postimage') AS post,
        bool_or(change_type <> 'insert') AS needs_prior
    FROM (SELECT *, struct_pack(full_name, marital_status, gender, birthdate, updated_at) AS image FROM customer_feed)
    GROUP BY ALL
),
chained AS (
    SELECT *, lag(coalesce(post, inserted)) OVER (PARTITION BY customer_key ORDER BY commit_version) AS previous
    FROM steps
),
problems AS (
    SELECT customer_key, commit_version, unnest([
        if(post IS NOT NULL AND pre IS NULL, 'missing_preimage', NULL),
        if(pre IS NOT NULL AND post IS NULL, 'missing_postimage', NULL),
        if(needs_prior AND previous IS NULL, 'no_prior_row', NULL),
        if(inserted IS NOT NULL AND previous IS NOT NULL, 'double_insert', NULL),
        if(pre IS NOT NULL AND previous IS NOT NULL AND pre IS DISTINCT FROM previous, 'stale_preimage', NULL)
    ]) AS problem
    FROM chained
)
SELECT * FROM problems WHERE problem IS NOT NULL
