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
)
SELECT
    saleid,
    CASE WHEN t.saleid IS NULL THEN 'missing' WHEN s.saleid IS NULL THEN 'deleted' ELSE 'stale' END
        AS issue,
    s.saleamount AS source_amount,
    t.saleamount AS target_amount,
    s.last_updated_date AS source_stamp,
    t.last_updated_date AS target_stamp
FROM sales_snap2 s FULL JOIN target t USING (saleid)
WHERE s.saleid IS DISTINCT FROM t.saleid
    OR s.customerid IS DISTINCT FROM t.customerid
    OR s.productid IS DISTINCT FROM t.productid
    OR s.regionid IS DISTINCT FROM t.regionid
    OR s.saleamount IS DISTINCT FROM t.saleamount
    OR s.saledate IS DISTINCT FROM t.saledate
