-- The windows run over daily counts, so even the most frequent label has one row per day in them.
WITH daily AS (
    SELECT label, dt, unix_date(try_cast(dt AS DATE)) AS day_no, count(*) AS c
    FROM IDENTIFIER(:dated_rows)
    WHERE dt RLIKE r'\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z'
    GROUP BY label, dt
)

SELECT
    label,
    dt,
    c,
    sum(c) OVER (PARTITION BY label ORDER BY day_no) AS running_rows,
    sum(c) OVER (PARTITION BY label ORDER BY day_no RANGE 6 PRECEDING) AS rows_7d
FROM daily
WHERE day_no IS NOT NULL
