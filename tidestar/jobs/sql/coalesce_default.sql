SELECT saleid, coalesce(last_updated_date, TIMESTAMP '1900-01-01') AS last_updated_date
FROM sales_snap2
