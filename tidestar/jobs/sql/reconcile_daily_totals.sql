WITH loaded AS (
    SELECT * REPLACE (date_trunc('millisecond', last_updated_date) AS last_updated_date)
    FROM sales_snap1 s
    WHERE s.last_updated_date > TIMESTAMP '1900-01-01'
),
delta AS (
    SELECT * REPLACE (date_trunc('millisecond', last_updated_date) AS last_updated_date)
    FROM sales_snap2 s
    WHERE s.last_updated_date
        > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM loaded)
),
target AS (
    SELECT * FROM delta
    UNION ALL BY NAME
    SELECT * FROM loaded ANTI JOIN delta USING (saleid)
),
sides AS (
    SELECT true AS in_source, * FROM sales_snap2
    UNION ALL BY NAME
    SELECT false AS in_source, * FROM target
)
SELECT
    saledate AS sale_date,
    regionid AS region_id,
    count(*) FILTER (in_source) AS source_rows,
    count(*) FILTER (NOT in_source) AS target_rows,
    coalesce(sum(saleamount) FILTER (in_source), 0)::DECIMAL(28, 2) AS source_amount,
    coalesce(sum(saleamount) FILTER (NOT in_source), 0)::DECIMAL(28, 2) AS target_amount,
    list((saleid, customerid, productid, saleamount) ORDER BY saleid) FILTER (in_source)
        IS NOT DISTINCT FROM
        list((saleid, customerid, productid, saleamount) ORDER BY saleid) FILTER (NOT in_source)
        AS in_sync
FROM sides
GROUP BY ALL
