-- What three ingest runs add when files arrive before the first and the third.
WITH arrivals AS (
    SELECT if(landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00', 1, 3) AS run_no, count(*) AS added,
        sum(round(total_amount::DOUBLE * 100)::BIGINT) AS cents
    FROM transactions_raw
    GROUP BY ALL
)
SELECT run_no, coalesce(added, 0) AS rows_added, coalesce(cents, 0) / 100 AS amount_added,
    (sum(coalesce(added, 0)) OVER (ORDER BY run_no))::BIGINT AS rows_total
FROM (VALUES (1), (2), (3)) AS runs (run_no)
LEFT JOIN arrivals USING (run_no)
