SELECT
    saleid,
    CASE
        WHEN saleid IS NULL THEN 'null_key'
        WHEN saleid IN (SELECT saleid FROM sales_snap2) THEN 'ambiguous_update'
        ELSE 'duplicate_insert'
    END AS outcome,
    count(*) AS delta_rows,
    count(DISTINCT change_id) AS distinct_changes,
    count(DISTINCT change_id) FILTER (last_updated_date = newest) AS tied_changes
FROM (SELECT *, max(last_updated_date) OVER (PARTITION BY saleid) AS newest FROM sales_feed)
GROUP BY saleid
HAVING saleid IS NULL OR count(*) > 1
