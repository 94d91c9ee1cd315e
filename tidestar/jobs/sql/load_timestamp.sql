SELECT saleid, last_updated_date, TIMESTAMP '2025-08-01' AS load_date
FROM sales_snap2
WHERE last_updated_date > (
    SELECT coalesce(max(last_updated_date), TIMESTAMP '1900-01-01')
    FROM etl_batch_control
    WHERE table_name = 'SALES'
)
