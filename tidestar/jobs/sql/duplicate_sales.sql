SELECT
    saleid AS sale_id,
    min(saleid) OVER alike AS original_sale_id,
    count(*) OVER alike AS group_size,
    saleamount AS sale_amount
FROM sales_snap2
WHERE productid IS NOT NULL AND saleamount IS NOT NULL AND last_updated_date IS NOT NULL
WINDOW alike AS (
    PARTITION BY customerid, productid, regionid, saleamount, saledate, last_updated_date
)
QUALIFY sale_id <> original_sale_id
