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
)
SELECT
    table_name,
    count(row_id) AS row_count,
    coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') AS watermark,
    date_trunc('second', watermark) AS control_watermark,
    count(row_id) - count(last_updated_date) AS null_stamps,
    count(*) FILTER (last_updated_date <= '1900-01-01') AS floor_stamps,
    count(*) FILTER (last_updated_date > '2025-08-01') AS future_stamps,
    max(last_updated_date) FILTER (last_updated_date <= '2025-08-01') AS newest_past_stamp,
    (newest_past_stamp >= '2025-07-31') IS NOT TRUE AS is_stale
FROM (SELECT unnest(['customer', 'product', 'region', 'sales']) AS table_name)
LEFT JOIN snap2 USING (table_name)
GROUP BY table_name
