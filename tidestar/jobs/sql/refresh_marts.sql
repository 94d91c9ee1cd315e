WITH snap1 AS (
    SELECT 'customer' AS table_name, * RENAME (customerid AS row_id, customername AS row_name)
    FROM customer_snap1
    UNION ALL BY NAME
    SELECT 'product' AS table_name, * RENAME (productid AS row_id, productname AS row_name)
    FROM product_snap1
    UNION ALL BY NAME
    SELECT 'region' AS table_name, * RENAME (regionid AS row_id, regionname AS row_name)
    FROM region_snap
    UNION ALL BY NAME
    SELECT 'sales' AS table_name, * RENAME (saleid AS row_id)
    FROM sales_snap1
),
snap2 AS (
    SELECT 'customer' AS table_name, * RENAME (customerid AS row_id, customername AS row_name)
    FROM customer_snap2
    UNION ALL BY NAME
    SELECT 'product' AS table_name, * RENAME (productid AS row_id, productname AS row_name)
    FROM product_snap2
    UNION ALL BY NAME
    SELECT 'region' AS table_name, * RENAME (regionid AS row_id, regionname AS row_name)
    FROM region_snap
    UNION ALL BY NAME
    SELECT 'sales' AS table_name, * RENAME (saleid AS row_id)
    FROM sales_snap2
),
changed AS (
    SELECT *
    FROM snap2 s
    WHERE s.last_updated_date > (
        SELECT coalesce(max(t.last_updated_date), TIMESTAMP '1900-01-01')
        FROM snap1 t
        WHERE t.table_name = s.table_name
    )
),
marts AS (
    SELECT * FROM changed
    UNION ALL BY NAME
    SELECT *
    FROM snap1 m
    WHERE NOT EXISTS (
        SELECT 1
        FROM changed c
        WHERE c.table_name = m.table_name AND c.row_id = m.row_id AND (
            m.table_name <> 'sales'
            OR (c.customerid = m.customerid AND c.productid = m.productid
                AND c.regionid = m.regionid AND c.saledate = m.saledate)
        )
    )
),
runs AS (
    SELECT 1 AS run_no, * FROM snap1
    UNION ALL BY NAME
    SELECT 2 AS run_no, * FROM marts
    UNION ALL BY NAME
    SELECT 3 AS run_no, * FROM snap2
),
expected AS (
    SELECT run_no, unnest(['customer', 'product', 'region', 'sales']) AS table_name
    FROM (VALUES (1), (2), (3)) numbers (run_no)
)
SELECT
    run_no,
    if(table_name = 'sales', 'fct_', 'dim_') || table_name AS model,
    count(row_id) AS row_count,
    count(row_id) FILTER (
        table_name = 'sales'
        AND (customerid IS NULL OR productid IS NULL OR regionid IS NULL OR saledate IS NULL)
    ) AS null_key_rows,
    max(last_updated_date) AS newest_stamp,
    if(table_name = 'sales', coalesce(sum(saleamount), 0), NULL)::DECIMAL(28, 2) AS amount_total
FROM expected LEFT JOIN runs USING (run_no, table_name)
GROUP BY run_no, table_name
