SELECT * REPLACE (
    strftime(last_updated_date, '%Y-%m-%d %H:%M:%S.%g') AS last_updated_date,
    strftime(committed_at, '%Y-%m-%d %H:%M:%S.%g') AS committed_at
)
FROM sales_feed
