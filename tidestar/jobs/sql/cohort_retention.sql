WITH sales AS (
    SELECT
        *,
        date_trunc('month', min(saledate) OVER (PARTITION BY customerid))::DATE AS cohort_month
    FROM sales_snap2
    WHERE customerid IS NOT NULL AND saledate IS NOT NULL
),
cohorts AS (
    SELECT cohort_month, count(DISTINCT customerid) AS cohort_size FROM sales GROUP BY ALL
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, saledate)::INT AS months_since,
    cohort_size,
    count(DISTINCT customerid) AS active_customers,
    active_customers / cohort_size AS retention,
    coalesce(sum(saleamount), 0)::DECIMAL(28, 2) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
