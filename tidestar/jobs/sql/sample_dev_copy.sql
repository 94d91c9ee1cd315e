WITH sales AS (
    SELECT * FROM sales_snap2 WHERE starts_with(sha256(customerid::VARCHAR), '0')
)
SELECT 'sales' AS table_name, saleid AS row_id, last_updated_date FROM sales
UNION ALL
SELECT 'customer', customerid, last_updated_date
FROM customer_snap2
WHERE starts_with(sha256(customerid::VARCHAR), '0')
UNION ALL
SELECT 'product', productid, last_updated_date FROM product_snap2 SEMI JOIN sales USING (productid)
UNION ALL
SELECT 'region', regionid, last_updated_date FROM region_snap SEMI JOIN sales USING (regionid)
