-- One timeline per record, of its changes and its landed rows.
SELECT id, changed_at AS moment, false AS is_landing, change_id, op, label, NULL AS dt
FROM IDENTIFIER(:row_changes)
WHERE id IS NOT NULL
UNION ALL
SELECT id, landed_at, true, NULL, NULL, NULL, dt
FROM IDENTIFIER(:dated_rows)
