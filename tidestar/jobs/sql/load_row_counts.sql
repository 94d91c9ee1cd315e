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
targets AS (
    SELECT 2 AS run_no, * FROM raw1
    UNION ALL BY NAME
    SELECT 3 AS run_no, * FROM raw2
),
sources AS (
    SELECT 1 AS run_no, * FROM snap1
    UNION ALL BY NAME
    SELECT unnest([2, 3]) AS run_no, * FROM snap2
),
expected AS (
    SELECT run_no, unnest(['customer', 'product', 'region', 'sales']) AS table_name
    FROM (VALUES (1), (2), (3)) numbers (run_no)
),
starts AS (
    SELECT
        run_no,
        table_name,
        coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') AS watermark,
        count(row_id) AS stored_rows
    FROM expected LEFT JOIN targets USING (run_no, table_name)
    GROUP BY ALL
)
SELECT
    run_no,
    table_name,
    watermark,
    count(s.row_id) AS source_rows,
    count(*) FILTER (s.last_updated_date > watermark) AS rows_fetched,
    count(*) FILTER (s.last_updated_date > watermark AND t.row_id IS NULL) AS rows_inserted,
    rows_fetched - rows_inserted AS rows_updated,
    stored_rows + rows_inserted AS target_rows
FROM starts
LEFT JOIN sources s USING (run_no, table_name)
LEFT JOIN targets t USING (run_no, table_name, row_id)
GROUP BY run_no, table_name, watermark, stored_rows
