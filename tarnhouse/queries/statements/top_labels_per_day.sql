-- The day's total is a separate aggregate, not a window. That lets Spark cut each day down to its
-- top places inside every task, before the ranking brings a day's labels together.
WITH counts AS (
    SELECT dt, label, count(*) AS c
    FROM IDENTIFIER(:dated_rows)
    WHERE label IS NOT NULL
    GROUP BY dt, label
),

ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dt ORDER BY c DESC, label) AS place FROM counts
),

totals AS (
    SELECT dt, sum(c) AS day_rows FROM counts GROUP BY dt
)

SELECT ranked.dt, place, label, c, c / day_rows AS row_share
FROM ranked
JOIN totals ON ranked.dt <=> totals.dt
WHERE place <= :places
