-- Spells out what the source holds at every single run.
WITH changes AS (
    SELECT DISTINCT * FROM sales_feed WHERE saleid IS NOT NULL
),
sources AS (
    SELECT run_date, saleid, change_id, last_updated_date
    FROM (SELECT DISTINCT committed_at::DATE AS run_date FROM changes)
    JOIN changes ON committed_at::DATE <= run_date
    QUALIFY change_id = max(change_id) OVER (PARTITION BY run_date, saleid)
),
runs AS (
    SELECT
        run_date,
        greatest(TIMESTAMP '1900-01-01', max(max(last_updated_date)) OVER (
            ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS watermark
    FROM sources
    GROUP BY run_date
),
states AS (
    SELECT
        *,
        last_updated_date > watermark AS fetched,
        count(*) FILTER (last_updated_date > watermark) OVER so_far AS fetches,
        max(change_id) FILTER (last_updated_date > watermark) OVER so_far AS held_change
    FROM sources JOIN runs USING (run_date)
    WINDOW so_far AS (PARTITION BY saleid ORDER BY run_date)
)
SELECT
    run_date,
    watermark,
    count(*) FILTER (fetched) AS rows_fetched,
    count(*) FILTER (fetched AND fetches = 1) AS rows_inserted,
    count(held_change) AS target_rows,
    count(*) FILTER (held_change IS DISTINCT FROM change_id) AS rows_behind
FROM states
GROUP BY ALL
