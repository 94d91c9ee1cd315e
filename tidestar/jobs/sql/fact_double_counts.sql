WITH delta AS (
    SELECT *
    FROM sales_snap2
    WHERE last_updated_date
        > (SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01') FROM sales_snap1)
),
pairs AS (
    SELECT
        saleid,
        o.customerid || ' ' || o.productid || ' ' || o.regionid || ' ' || o.saledate AS old_parts,
        n.customerid || ' ' || n.productid || ' ' || n.regionid || ' ' || n.saledate AS new_parts,
        o.saleamount AS outdated_amount,
        o.last_updated_date AS outdated_stamp,
        n.saleamount AS current_amount,
        n.last_updated_date AS current_stamp
    FROM sales_snap1 o JOIN delta n USING (saleid)
)
SELECT
    saleid AS sale_id,
    sha256(saleid::VARCHAR) AS sale_key,
    if(old_parts <> new_parts, 'key_changed', 'null_key') AS cause,
    outdated_amount, outdated_stamp, current_amount, current_stamp
FROM pairs
WHERE (old_parts = new_parts) IS NOT TRUE
