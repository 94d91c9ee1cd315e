SELECT * REPLACE (
    saleid::DECIMAL(38, 0) AS saleid,
    customerid::DECIMAL(38, 0) AS customerid,
    productid::DECIMAL(38, 0) AS productid,
    regionid::VARCHAR AS regionid,
    saleamount::DECIMAL(28, 4) AS saleamount,
    saledate::TIMESTAMP AS saledate
)
FROM sales_snap2
WHERE last_updated_date > (
    SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01')
    FROM etl_batch_control
    WHERE table_name = 'SALES'
)
