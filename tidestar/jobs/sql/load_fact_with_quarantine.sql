WITH judged AS (
    SELECT
        *,
        nullif(concat_ws(
            ',',
            if(s.customerid IS NULL, 'null_customer', NULL),
            if(s.productid IS NULL, 'null_product', NULL),
            if(s.saledate IS NULL, 'null_date', NULL),
            if(s.customerid IS NOT NULL AND c.customerid IS NULL, 'unknown_customer', NULL),
            if(s.productid IS NOT NULL AND p.productid IS NULL, 'unknown_product', NULL),
            if(s.regionid IS NOT NULL AND r.regionid IS NULL, 'unknown_region', NULL)
        ), '') AS reasons
    FROM sales_snap2 s
    LEFT JOIN customer_snap2 c USING (customerid)
    LEFT JOIN product_snap2 p USING (productid)
    LEFT JOIN region_snap r USING (regionid)
)
SELECT
    saleid AS sale_id,
    sha256(saleid::VARCHAR) AS sale_key,
    saleamount AS sale_amount,
    if(reasons IS NULL, 'fact', 'quarantine') AS destination,
    reasons
FROM judged
