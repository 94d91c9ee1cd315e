WITH totals AS (
    SELECT
        regionid,
        date_trunc('month', saledate)::DATE AS sale_month,
        productid,
        count(*) AS n_sales,
        sum(saleamount)::DECIMAL(28, 2) AS revenue
    FROM sales_snap2
    WHERE COLUMNS(['regionid', 'productid', 'saledate', 'saleamount']) IS NOT NULL
    GROUP BY ALL
)
SELECT
    regionid AS region_id,
    sale_month,
    (row_number() OVER (PARTITION BY regionid, sale_month ORDER BY revenue DESC, productid))::INT
        AS product_rank,
    productid AS product_id,
    regionname AS region_name,
    productname AS product_name,
    n_sales,
    revenue
FROM totals
LEFT JOIN region_snap USING (regionid)
LEFT JOIN product_snap2 USING (productid)
QUALIFY product_rank <= 5
