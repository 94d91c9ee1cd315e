WITH ids AS (
    SELECT 'stg_customer' AS model, 'customer_id' AS column_name, customerid AS failing_value
    FROM (SELECT customerid FROM customer_snap2 UNION ALL SELECT customerid FROM customer_feed)
    UNION ALL
    SELECT 'stg_sales', 'sale_id', saleid
    FROM (SELECT saleid FROM sales_snap2 UNION ALL SELECT saleid FROM sales_feed)
)
SELECT *, count(*) AS n_records
FROM ids
WHERE failing_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
