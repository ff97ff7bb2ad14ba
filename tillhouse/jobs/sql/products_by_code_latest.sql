-- Each upper-cased code as its latest order describes it.
SELECT code AS product_code, name, brand, category, order_datetime AS last_ordered_at,
    count(DISTINCT (name, brand, category)) OVER (PARTITION BY code) AS variant_count
FROM (SELECT *, upper(replace(product_code, 'ß', 'ss')) AS code FROM transactions_raw)
WHERE code IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY code
    ORDER BY order_datetime DESC NULLS LAST, landed_at DESC, name DESC NULLS LAST, brand DESC NULLS LAST,
        category DESC NULLS LAST
)
