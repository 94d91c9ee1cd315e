SELECT * FROM sales_snap2
