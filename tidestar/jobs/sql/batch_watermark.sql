WITH snap2 AS (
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
    SELECT table_name, coalesce(last_updated_date, TIMESTAMP '1900-01-01') AS watermark
    FROM (SELECT unnest(['CUSTOMER', 'PRODUCT', 'REGION', 'SALES']) AS table_name)
    LEFT JOIN etl_batch_control USING (table_name)
),
pending AS (
    SELECT
        listed.*,
        count(row_id) AS pending_rows,
        date_trunc('second', max(last_updated_date)) AS next_watermark
    FROM listed
    LEFT JOIN snap2 ON snap2.table_name = lower(listed.table_name) AND last_updated_date > watermark
    GROUP BY ALL
)
SELECT table_name, next_watermark FROM pending
