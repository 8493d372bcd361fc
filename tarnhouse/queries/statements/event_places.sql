-- Reads event_timeline.sql with the history of each very busy user cut into slices. A slice is
-- numbered on its own and continues from the slices before it.
WITH slices AS (
    SELECT
        user_id,
        slice,
        count(*) AS events,
        max(struct(ts, event_id, event_type)).event_type AS last_type
    FROM IDENTIFIER(:timeline)
    WHERE slice IS NOT NULL
    GROUP BY user_id, slice
),

-- At most two rows per shuffle partition.
carried AS (
    SELECT
        user_id,
        slice,
        (sum(events) OVER so_far) - events AS events_before,
        lag(last_type) OVER so_far AS type_before
    FROM slices
    WINDOW so_far AS (PARTITION BY user_id ORDER BY slice)
),

numbered AS (
    SELECT
        user_id,
        slice,
        event_id,
        row_number() OVER in_slice AS place,
        lag(event_type) OVER in_slice AS prev
    FROM IDENTIFIER(:timeline)
    WINDOW in_slice AS (PARTITION BY user_id, slice ORDER BY ts, event_id, event_type)
)

SELECT /*+ BROADCAST(carried) */
    numbered.user_id,
    place + coalesce(events_before, 0L) AS rn,
    event_id,
    if(place = 1, type_before, prev) AS prev
FROM numbered
LEFT JOIN carried ON numbered.user_id <=> carried.user_id AND numbered.slice = carried.slice
