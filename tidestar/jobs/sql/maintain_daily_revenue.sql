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
    saledate AS sale_date,
    regionid AS region_id,
    count(*) AS n_sales,
    coalesce(sum(saleamount), 0)::DECIMAL(28, 2) AS revenue
FROM merged
GROUP BY ALL
