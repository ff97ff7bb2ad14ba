-- The rows of each delivery that break each rule.
WITH outcomes AS (
    SELECT landed_at, unnest([
        {rule_name: 'missing_value', failed: list_count(fields) < len(fields)},
        {rule_name: 'quantity_range', failed: total_quantity NOT BETWEEN 1 AND 10},
        {rule_name: 'amount_range', failed: total_amount NOT BETWEEN 20 AND 520},
        {rule_name: 'marital_status', failed: marital_status NOT IN ('Single', 'Married', 'Divorced')},
        {rule_name: 'gender', failed: gender NOT IN ('Male', 'Female', 'Other')},
        {rule_name: 'product_code', failed: NOT regexp_full_match(product_code, '[A-Za-z]{3}-[0-9]{5}')}
    ], recursive := true)
    FROM (SELECT *, list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS fields FROM transactions_raw)
)
SELECT landed_at, rule_name, count(*) AS row_count, count(*) FILTER (failed) AS failed_rows
FROM outcomes
GROUP BY ALL
