SELECT
    customerid, d.customername, d.last_updated_date, t.legacycode, d.loyaltytier,
    if(t.customerid IS NULL, 'inserted', 'updated') AS merge_action
FROM customer_snap2 d LEFT JOIN customer_snap1 t USING (customerid)
UNION ALL
SELECT customerid, customername, last_updated_date, legacycode, NULL, 'kept'
FROM customer_snap1 ANTI JOIN customer_snap2 USING (customerid)
