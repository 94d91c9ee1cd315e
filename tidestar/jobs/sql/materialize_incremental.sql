WITH delta AS (
    SELECT *
    FROM sales_snap2
    WHERE last_updated_date
        > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM sales_snap1)
),
merged AS (
    SELECT * FROM delta
    UNION ALL BY NAME
    SELECT * FROM sales_snap1 ANTI JOIN delta USING (saleid)
)
SELECT
    saleid AS sale_id,
    customerid AS customer_id,
    productid AS product_id,
    regionid AS region_id,
    saleamount AS sale_amount,
    saledate AS sale_date,
    last_updated_date
FROM merged
