-- One timeline per record, of its landed rows (without an edge) and of both edges of the period
-- that follows each of its changes.
SELECT
    id,
    change_id,
    stack(2, 'start', changed_at, 'end', changed_at + make_dt_interval(0, :hours)) AS (edge, moment)
FROM IDENTIFIER(:row_changes)
UNION ALL
SELECT id, NULL, NULL, landed_at
FROM IDENTIFIER(:dated_rows)
WHERE id IS NOT NULL
