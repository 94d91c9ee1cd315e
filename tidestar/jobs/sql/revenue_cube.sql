WITH cells AS (
    SELECT
        grouping(sale_month, regionid, productid)::INT AS rolled_up,
        sale_month,
        regionid,
        productid,
        count(*) AS n_sales,
        coalesce(sum(saleamount), 0)::DECIMAL(28, 2) AS revenue,
        count(DISTINCT customerid) AS n_customers
    FROM (SELECT *, date_trunc('month', saledate)::DATE AS sale_month FROM sales_snap2)
    GROUP BY CUBE (sale_month, regionid, productid)
)
SELECT
    rolled_up, sale_month, regionid AS region_id, productid AS product_id,
    regionname AS region_name, productname AS product_name, n_sales, revenue, n_customers
FROM cells
LEFT JOIN region_snap USING (regionid)
LEFT JOIN product_snap2 USING (productid)
