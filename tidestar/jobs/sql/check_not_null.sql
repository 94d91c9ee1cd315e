WITH failing AS (
    SELECT 'sale_id' AS column_name, * FROM sales_snap2 WHERE saleid IS NULL
    UNION ALL
    SELECT 'customer_id', * FROM sales_snap2 WHERE customerid IS NULL
    UNION ALL
    SELECT 'product_id', * FROM sales_snap2 WHERE productid IS NULL
    UNION ALL
    SELECT 'sale_date', * FROM sales_snap2 WHERE saledate IS NULL
)
SELECT
    column_name,
    saleid AS sale_id,
    customerid AS customer_id,
    productid AS product_id,
    regionid AS region_id,
    saleamount AS sale_amount,
    saledate AS sale_date,
    last_updated_date
FROM failing
