WITH checked_values (column_name, value) AS (
    SELECT 'customer_id', customerid::VARCHAR FROM customer_snap2
    UNION ALL SELECT 'customer_name', customername FROM customer_snap2
    UNION ALL SELECT 'change_id', change_id::VARCHAR FROM customer_feed
    UNION ALL SELECT 'saleid', saleid FROM sales_extract
    UNION ALL SELECT 'receiptcode', receiptcode FROM sales_extract
),
counted AS (
    SELECT column_name, value, count(*) AS n_rows FROM checked_values GROUP BY ALL
),
declared (model, column_name, present) AS (
    VALUES
        ('dim_department', 'department_id', FALSE),
        ('stg_customer', 'customer_id', TRUE),
        ('stg_customer', 'customer_name', TRUE),
        ('customer_changes', 'loyaltytier', FALSE),
        ('customer_changes', 'change_id', TRUE),
        ('sale_lines', 'saleid', TRUE),
        ('sale_lines', 'receiptcode', TRUE)
),
by_column AS (
    SELECT
        declared.*,
        count(value) FILTER (n_rows > 1) AS repeated,
        coalesce(sum(n_rows) FILTER (value IS NULL), 0)::BIGINT AS missing
    FROM declared LEFT JOIN counted USING (column_name)
    GROUP BY ALL
),
outcomes AS (
    SELECT *, unnest(['unique', 'not_null']) AS check_name, unnest([repeated, missing]) AS found
    FROM by_column
)
SELECT
    model, column_name, check_name,
    CASE WHEN NOT present THEN 'error' WHEN found = 0 THEN 'pass' ELSE 'fail' END AS status,
    if(present, found, NULL) AS failures
FROM outcomes
