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
appended AS (SELECT * FROM snap1 UNION ALL BY NAME SELECT * FROM snap2),
delta AS (
    SELECT *
    FROM appended s
    WHERE s.last_updated_date > (
        SELECT coalesce(max(t.last_updated_date), TIMESTAMP '1900-01-01')
        FROM snap1 t
        WHERE t.table_name = s.table_name
    )
),
ids AS (
    SELECT 'stg_' AS layer, table_name, row_id FROM appended
    UNION ALL
    SELECT 'dim_', table_name, row_id FROM delta
    UNION ALL
    SELECT 'dim_', table_name, row_id FROM snap1 ANTI JOIN delta USING (table_name, row_id)
),
checked AS (
    SELECT layer, unnest(['customer', 'product', 'region']) AS table_name
    FROM (VALUES ('stg_'), ('dim_')) layers (layer)
),
outcomes AS (
    SELECT
        layer || table_name AS model,
        table_name || '_id' AS column_name,
        unnest(['unique', 'not_null']) AS check_name,
        unnest([
            count(row_id) FILTER (n_rows > 1),
            coalesce(max(n_rows) FILTER (row_id IS NULL), 0)
        ]) AS failures
    FROM checked
    LEFT JOIN (SELECT *, count(*) AS n_rows FROM ids GROUP BY ALL) USING (layer, table_name)
    GROUP BY layer, table_name
    UNION ALL
    SELECT
        'stg_sales',
        unnest(['sale_id', 'customer_id', 'product_id', 'sale_date']),
        'not_null',
        count(*) - unnest([count(row_id), count(customerid), count(productid), count(saledate)])
    FROM appended
    WHERE table_name = 'sales'
)
SELECT *, failures = 0 AS passed FROM outcomes
