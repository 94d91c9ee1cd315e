SELECT
    saleid,
    CASE WHEN o.saleid IS NULL THEN 'insert' WHEN n.saleid IS NULL THEN 'delete' ELSE 'update' END
        AS change_type,
    CASE WHEN change_type = 'update' THEN concat_ws(
        ',',
        if(o.customerid IS DISTINCT FROM n.customerid, 'customerid', NULL),
        if(o.productid IS DISTINCT FROM n.productid, 'productid', NULL),
        if(o.regionid IS DISTINCT FROM n.regionid, 'regionid', NULL),
        if(o.saleamount IS DISTINCT FROM n.saleamount, 'saleamount', NULL),
        if(o.saledate IS DISTINCT FROM n.saledate, 'saledate', NULL)
    ) END AS changed_columns,
    o.last_updated_date AS old_stamp,
    n.last_updated_date AS new_stamp,
    (
        n.last_updated_date
        > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM sales_snap1)
    ) IS TRUE AS seen_by_watermark
FROM sales_snap1 o FULL JOIN sales_snap2 n USING (saleid)
WHERE changed_columns IS DISTINCT FROM ''
