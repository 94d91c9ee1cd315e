WITH parsed AS (
    SELECT
        line_no,
        last_updated_date,
        trim(last_updated_date, ' ') AS given,
        CASE WHEN given >= '0001' AND given
            SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?'
            THEN try_cast(left(given, 23) AS TIMESTAMP) END AS parsed_stamp
    FROM sales_extract
)
SELECT
    line_no,
    CASE
        WHEN coalesce(given, '') = '' THEN 'missing'
        WHEN parsed_stamp IS NULL THEN 'invalid'
        ELSE 'ok'
    END AS status,
    parsed_stamp,
    strftime(parsed_stamp, '%Y-%m-%d %H:%M:%S.%g') AS text_millis,
    strftime(parsed_stamp, '%Y-%m-%d %H:%M:%S') AS text_seconds,
    coalesce(parsed_stamp, TIMESTAMP '1900-01-01') AS stamp_or_floor
FROM parsed
