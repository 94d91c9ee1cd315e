WITH versions AS (
    SELECT
        saleid, change_id, committed_at,
        struct_pack(customerid, productid, regionid, saleamount, saledate) AS sale
    FROM (FROM sales_snap2 UNION ALL BY NAME SELECT DISTINCT * FROM sales_feed)
    WHERE saleid IS NOT NULL
),
altering AS (
    SELECT *, lag(sale) OVER (PARTITION BY saleid ORDER BY change_id NULLS FIRST) AS previous
    FROM versions
    QUALIFY sale IS DISTINCT FROM previous
)
SELECT saleid, change_id, 'posting' AS entry_type, committed_at, sale.*, 1 AS n_sales
FROM altering
UNION ALL
SELECT
    saleid, change_id, 'reversal', committed_at, previous.customerid, previous.productid,
    previous.regionid, -previous.saleamount, previous.saledate, -1
FROM altering
WHERE previous IS NOT NULL
