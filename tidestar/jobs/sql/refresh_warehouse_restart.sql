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
raw1 AS (
    SELECT * REPLACE (date_trunc('millisecond', last_updated_date) AS last_updated_date)
    FROM snap1
    WHERE snap1.last_updated_date > TIMESTAMP '1900-01-01'
),
delta AS (
    SELECT * REPLACE (date_trunc('millisecond', last_updated_date) AS last_updated_date)
    FROM snap2 s
    WHERE s.last_updated_date > (
        SELECT coalesce(max(t.last_updated_date), TIMESTAMP '1900-01-01')
        FROM raw1 t
        WHERE t.table_name = s.table_name
    )
),
raw2 AS (
    SELECT * FROM delta
    UNION ALL BY NAME
    SELECT * FROM raw1 ANTI JOIN delta USING (table_name, row_id)
),
changed AS (
    SELECT *
    FROM raw2 s
    WHERE s.last_updated_date > (
        SELECT coalesce(max(t.last_updated_date), TIMESTAMP '1900-01-01')
        FROM raw1 t
        WHERE t.table_name = s.table_name
    )
),
marts AS (
    SELECT * FROM changed
    UNION ALL BY NAME
    SELECT *
    FROM raw1 m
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
visible AS (
    SELECT 'stopped' AS phase, table_name AS name, * FROM raw2 WHERE table_name <> 'sales'
    UNION ALL BY NAME
    SELECT 'stopped' AS phase, table_name AS name, * FROM raw1 WHERE table_name = 'sales'
    UNION ALL BY NAME
    SELECT 'stopped' AS phase, if(table_name = 'sales', 'fct_', 'dim_') || table_name AS name, *
    FROM raw1
    UNION ALL BY NAME
    SELECT 'retried' AS phase, table_name AS name, * FROM raw2
    UNION ALL BY NAME
    SELECT 'retried' AS phase, if(table_name = 'sales', 'fct_', 'dim_') || table_name AS name, *
    FROM marts
),
expected AS (
    SELECT phase, unnest([
        'customer', 'product', 'region', 'sales',
        'dim_customer', 'dim_product', 'dim_region', 'fct_sales'
    ]) AS name
    FROM (VALUES ('stopped'), ('retried')) phases (phase)
)
SELECT
    phase,
    name AS table_name,
    count(row_id) AS row_count,
    max(last_updated_date) AS newest_stamp,
    sum(saleamount)::DECIMAL(28, 2) AS amount_total
FROM expected LEFT JOIN visible USING (phase, name)
GROUP BY phase, name
