SELECT unnest(['sales', 'stg_sales']) AS table_name, count(*) AS row_count FROM sales_snap2
