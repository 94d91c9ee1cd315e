SELECT saleid, strftime(last_updated_date, '%Y-%m-%d %H:%M:%S') AS last_updated_date
FROM sales_snap2
