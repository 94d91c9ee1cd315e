SELECT customerid, customername, last_updated_date, legacycode FROM customer_snap1
