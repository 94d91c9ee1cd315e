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
delta AS (
    SELECT *
    FROM snap2 s
    WHERE s.last_updated_date > (
        SELECT coalesce(max(t.last_updated_date), TIMESTAMP '1900-01-01')
        FROM snap1 t
        WHERE t.table_name = s.table_name
    )
),
candidate_rows AS (
    SELECT
        *,
        row_id IS NULL OR if(
            table_name = 'sales',
            customerid IS NULL OR productid IS NULL OR saledate IS NULL,
            count(*) OVER (PARTITION BY table_name, row_id) > 1
        ) AS fails
    FROM (
        SELECT * FROM delta
        UNION ALL BY NAME
        SELECT * FROM snap1 ANTI JOIN delta USING (table_name, row_id)
    )
),
candidates AS (
    SELECT
        table_name,
        count(fails) AS candidate_rows,
        count(*) FILTER (fails) AS failing_rows,
        max(last_updated_date) AS newest
    FROM (SELECT unnest(['customer', 'product', 'region', 'sales']) AS table_name)
    LEFT JOIN candidate_rows USING (table_name)
    GROUP BY ALL
)
SELECT
    table_name,
    candidate_rows,
    failing_rows,
    failing_rows = 0 AS published,
    if(published, candidate_rows, count(row_id)) AS visible_rows,
    if(published, newest, max(last_updated_date)) AS visible_newest_stamp
FROM candidates LEFT JOIN snap1 USING (table_name)
GROUP BY table_name, candidate_rows, failing_rows, newest
