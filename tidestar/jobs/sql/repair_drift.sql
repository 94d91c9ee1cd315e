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
    * EXCLUDE (loaded_stamp)
    REPLACE (if(change_type IS NULL, loaded_stamp, last_updated_date) AS last_updated_date)
FROM (
    SELECT
        s.* EXCLUDE (saleschannel),
        m.last_updated_date AS loaded_stamp,
        CASE
            WHEN m.saleid IS NULL THEN 'insert'
            WHEN (s.customerid, s.productid, s.regionid, s.saleamount, s.saledate)
                IS DISTINCT FROM (m.customerid, m.productid, m.regionid, m.saleamount, m.saledate)
                THEN 'update'
        END AS change_type
    FROM sales_snap2 s LEFT JOIN merged m USING (saleid)
)
