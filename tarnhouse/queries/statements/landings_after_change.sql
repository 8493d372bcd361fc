-- Reads periods_and_landings.sql with each very busy record cut into slices. The rows in a period
-- are those that landed after its start less those that landed after its end, so one pass from the
-- latest moment backwards counts them all, and no change is ever paired with a row.
WITH entries AS (
    SELECT *, if(edge IS NULL, moment, NULL) AS landed_at FROM IDENTIFIER(:timeline)
),

-- What landed in the later slices. At most two rows per shuffle partition.
carried AS (
    SELECT
        id,
        slice,
        sum(count(landed_at)) OVER later_slices AS rows_beyond,
        min(min(landed_at)) OVER later_slices AS next_beyond
    FROM entries
    WHERE slice IS NOT NULL
    GROUP BY id, slice
    WINDOW later_slices AS (
        PARTITION BY id ORDER BY slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),

counted AS (
    SELECT
        id,
        slice,
        change_id,
        edge,
        count(landed_at) OVER later AS rows_in_slice,
        min(landed_at) OVER later AS next_in_slice
    FROM entries
    WINDOW later AS (
        PARTITION BY id, slice ORDER BY moment DESC, edge DESC NULLS LAST ROWS UNBOUNDED PRECEDING
    )
),

edges AS (
    SELECT /*+ BROADCAST(carried) */
        change_id,
        edge,
        rows_in_slice + coalesce(rows_beyond, 0) AS rows_after,
        coalesce(next_in_slice, next_beyond) AS next_landed_at
    FROM counted
    LEFT JOIN carried USING (id, slice)
    WHERE edge IS NOT NULL
)

-- Copies of a change have equal edges, and fold into one row here.
SELECT
    change_id,
    max(rows_after) - min(rows_after) AS later_rows,
    if(max(rows_after) > min(rows_after), min(next_landed_at), NULL) AS first_landed_at
FROM edges
GROUP BY change_id
