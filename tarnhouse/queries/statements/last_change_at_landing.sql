-- Reads changes_and_landings.sql with each very busy record cut into slices. Carrying the last
-- change forward along the timeline takes one sort, where a join would pair each row with every
-- earlier change of its record.
WITH entries AS (
    SELECT *, if(is_landing, NULL, struct(moment, change_id, op, label)) AS change
    FROM IDENTIFIER(:timeline)
),

-- The last change in the earlier slices. At most two rows per shuffle partition.
carried AS (
    SELECT
        id,
        slice,
        max(max(change)) OVER (
            PARTITION BY id ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS change_before
    FROM entries
    WHERE slice IS NOT NULL
    GROUP BY id, slice
),

matched AS (
    SELECT
        id,
        slice,
        moment,
        is_landing,
        dt,
        last(change) IGNORE NULLS OVER (
            PARTITION BY id, slice ORDER BY moment, is_landing, change_id ROWS UNBOUNDED PRECEDING
        ) AS change_in_slice
    FROM entries
),

landings AS (
    SELECT /*+ BROADCAST(carried) */
        id, dt, moment, coalesce(change_in_slice, change_before) AS change
    FROM matched
    LEFT JOIN carried USING (id, slice)
    WHERE is_landing
)

SELECT id, dt, moment AS landed_at, change.change_id, change.op, change.label AS changed_label
FROM landings
