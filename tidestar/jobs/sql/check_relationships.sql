WITH snap2 AS (
    SELECT 'customer' AS table_name, * RENAME (customerid AS row_id, customername AS row_name)
    FROM customer_snap2
    UNION ALL BY NAME
    SELECT 'product' AS table_name, * RENAME (productid AS row_id, productname AS row_name)
    FROM product_snap2
    UNION ALL BY NAME
    SELECT 'region' AS table_name, * RENAME (regionid AS row_id, regionname AS row_name)
    FROM region_snap
),
used AS (
    SELECT
        unnest(['customer', 'product', 'region']) AS table_name,
        unnest([customerid, productid, regionid]) AS row_id,
        saleamount,
        saledate
    FROM sales_snap2
)
SELECT
    table_name AS dimension,
    row_id AS missing_id,
    sha256(row_id::VARCHAR) AS missing_key,
    count(*) AS n_sales,
    coalesce(sum(saleamount), 0)::DECIMAL(28, 2) AS revenue,
    min(saledate) AS first_sale_date,
    max(saledate) AS last_sale_date
FROM used ANTI JOIN snap2 USING (table_name, row_id)
WHERE row_id IS NOT NULL
GROUP BY table_name, row_id
