-- Nulls, cardinality, skew and text length of each transaction column.
WITH as_text AS (
    SELECT COLUMNS(*)::VARCHAR
    FROM (SELECT * EXCLUDE (source_file, landed_at) REPLACE (total_amount + 0 AS total_amount) FROM transactions_raw)
),
counted AS (
    SELECT column_name, value, count(*) AS hits
    FROM as_text UNPIVOT (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, (SELECT count(*) FROM transactions_raw) AS row_count,
    ((SELECT count(*) FROM transactions_raw) - coalesce(sum(hits), 0))::BIGINT AS null_count,
    count(value) AS distinct_count, coalesce(max(hits), 0) AS top_count,
    max(length(value)) FILTER (column_type = 'VARCHAR')::INT AS max_length
FROM (DESCRIBE SELECT * EXCLUDE (source_file, landed_at) FROM transactions_raw)
LEFT JOIN counted USING (column_name)
GROUP BY column_name
