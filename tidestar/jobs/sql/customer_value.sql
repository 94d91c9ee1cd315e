WITH main_regions AS (
    SELECT customerid, regionid AS main_region_id
    FROM sales_snap2
    WHERE regionid IS NOT NULL
    GROUP BY customerid, regionid
    QUALIFY row_number() OVER (PARTITION BY customerid ORDER BY count(*) DESC, regionid) = 1
)
SELECT
    customerid AS customer_id,
    customername AS customer_name,
    count(saleid) AS n_sales,
    count(DISTINCT productid) AS n_products,
    coalesce(sum(saleamount), 0)::DECIMAL(28, 2) AS revenue,
    min(saledate) AS first_sale_date,
    max(saledate) AS last_sale_date,
    main_region_id,
    rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM customer_snap2
LEFT JOIN sales_snap2 USING (customerid)
LEFT JOIN main_regions USING (customerid)
GROUP BY customerid, customername, main_region_id
