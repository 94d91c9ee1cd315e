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
listed AS (
    SELECT name, c.last_updated_date AS watermark, c.load_date
    FROM (SELECT unnest(['CUSTOMER', 'EMPLOYEE', 'PRODUCT', 'REGION', 'SALES']) AS name)
    LEFT JOIN etl_batch_control c ON c.table_name = name
),
loads AS (
    SELECT
        name,
        count(s.row_id) AS rows_fetched,
        count(s.row_id) - count(t.row_id) AS rows_inserted,
        date_trunc('second', max(s.last_updated_date)) AS reached
    FROM listed
    LEFT JOIN snap2 s
        ON s.table_name = lower(name)
        AND s.last_updated_date > coalesce(watermark, TIMESTAMP '1900-01-01')
    LEFT JOIN snap1 t ON t.table_name = s.table_name AND t.row_id = s.row_id
    WHERE name <> 'EMPLOYEE'
    GROUP BY name
)
SELECT
    name AS table_name,
    CASE WHEN rows_fetched > 0 THEN 'loaded' WHEN rows_fetched = 0 THEN 'skipped' ELSE 'failed' END
        AS status,
    rows_fetched,
    rows_inserted,
    rows_inserted + (SELECT count(*) FROM snap1 t WHERE t.table_name = lower(name)) AS target_rows,
    coalesce(reached, watermark) AS control_watermark,
    if(rows_fetched > 0, TIMESTAMP '2025-08-01', load_date) AS load_date
FROM listed LEFT JOIN loads USING (name)
