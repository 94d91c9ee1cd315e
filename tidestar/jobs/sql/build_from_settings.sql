WITH sources (table_name, source_name, listed_as, view_name, mart_name) AS (
    VALUES
        ('customer', 'shop.dbo.customer', 'customer_snap2', 'stg_customer', 'dim_customer'),
        ('product', 'shop.dbo.product', 'product_snap2', 'stg_product', 'dim_product'),
        ('region', 'shop.dbo.region', 'region_snap', 'stg_region', 'dim_region'),
        ('sales', 'shop.dbo.sales', 'sales_snap2', 'stg_sales', 'fct_sales'),
        ('old_sales', 'shop.archive.sales', 'sales_snap1', NULL, NULL)
),
source_rows (table_name, stamp, amount) AS (
    SELECT 'sales', last_updated_date, saleamount FROM sales_snap2
    UNION ALL SELECT 'old_sales', last_updated_date, saleamount FROM sales_snap1
    UNION ALL SELECT 'customer', last_updated_date, NULL FROM customer_snap2
    UNION ALL SELECT 'product', last_updated_date, NULL FROM product_snap2
    UNION ALL SELECT 'region', last_updated_date, NULL FROM region_snap
),
raw AS (
    SELECT
        sources.*,
        count(stamp) AS row_count,
        date_trunc('millisecond', max(stamp)) AS newest_stamp,
        sum(amount)::DECIMAL(28, 2) AS amount_total
    FROM sources
    LEFT JOIN (FROM source_rows WHERE stamp > TIMESTAMP '1900-01-01') USING (table_name)
    GROUP BY ALL
)
SELECT
    'raw' AS layer, table_name, source_name,
    (
        SELECT string_agg(lower(column_name), ',' ORDER BY ordinal_position)
        FROM column_catalog c WHERE lower(c.table_name) = listed_as
    ) AS loaded_columns,
    row_count, newest_stamp, amount_total
FROM raw
UNION ALL
SELECT
    unnest(['staging', 'mart']), unnest([view_name, mart_name]), NULL, NULL,
    row_count, newest_stamp, amount_total
FROM raw
WHERE view_name IS NOT NULL
