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
stored AS (
    SELECT delta.*, raw1.legacycode FROM delta LEFT JOIN raw1 USING (table_name, row_id)
    UNION ALL BY NAME
    SELECT * FROM raw1 ANTI JOIN delta USING (table_name, row_id)
)
SELECT
    table_name, row_id, row_name, legacycode, loyaltytier,
    customerid, productid, regionid, saleamount, saledate, saleschannel, last_updated_date
FROM stored
