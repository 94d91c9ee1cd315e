SELECT
    customerid AS "CUSTOMERID",
    customername AS "CUSTOMERNAME",
    last_updated_date AS "LAST_UPDATED_DATE",
    loyaltytier AS "LOYALTYTIER"
FROM customer_snap2
