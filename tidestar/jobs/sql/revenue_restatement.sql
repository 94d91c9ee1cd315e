WITH old AS (
    SELECT saleid, date_trunc('month', saledate)::DATE AS sale_month, saleamount FROM sales_snap1
),
new AS (
    SELECT saleid, date_trunc('month', saledate)::DATE AS sale_month, saleamount FROM sales_snap2
),
entries AS (
    SELECT 'old' AS kind, * FROM old
    UNION ALL
    SELECT 'new', * FROM new
    UNION ALL
    SELECT 'added', * FROM new ANTI JOIN old USING (saleid)
    UNION ALL
    SELECT 'removed', * FROM old ANTI JOIN new USING (saleid)
    UNION ALL
    SELECT
        unnest(['moved_out', 'moved_in']),
        saleid,
        unnest([o.sale_month, n.sale_month]),
        unnest([o.saleamount, n.saleamount])
    FROM old o JOIN new n USING (saleid)
    WHERE o.sale_month IS DISTINCT FROM n.sale_month
    UNION ALL
    SELECT
        'repriced',
        saleid,
        n.sale_month,
        coalesce(n.saleamount, 0)::DECIMAL(28, 2) - coalesce(o.saleamount, 0)
    FROM old o JOIN new n USING (saleid)
    WHERE o.sale_month IS NOT DISTINCT FROM n.sale_month
)
SELECT
    sale_month,
    coalesce(sum(saleamount) FILTER (kind = 'old'), 0)::DECIMAL(28, 2) AS old_revenue,
    coalesce(sum(saleamount) FILTER (kind = 'added'), 0)::DECIMAL(28, 2) AS added,
    coalesce(sum(saleamount) FILTER (kind = 'removed'), 0)::DECIMAL(28, 2) AS removed,
    coalesce(sum(saleamount) FILTER (kind = 'moved_in'), 0)::DECIMAL(28, 2) AS moved_in,
    coalesce(sum(saleamount) FILTER (kind = 'moved_out'), 0)::DECIMAL(28, 2) AS moved_out,
    coalesce(sum(saleamount) FILTER (kind = 'repriced'), 0)::DECIMAL(28, 2) AS repriced,
    coalesce(sum(saleamount) FILTER (kind = 'new'), 0)::DECIMAL(28, 2) AS new_revenue
FROM entries
GROUP BY sale_month
