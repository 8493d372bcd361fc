WITH manifests AS (
    SELECT
        batch_id,
        declared_rows,
        filter(coalesce(declared_days, array()), entry -> entry.row_count IS NOT NULL) AS entries
    FROM IDENTIFIER(:deliveries)
)

SELECT DISTINCT
    batch_id,
    sort_array(array_distinct(array_compact(entries.dt))) AS day_list,
    aggregate(entries.row_count, 0L, (total, row_count) -> total + row_count) AS listed_rows,
    -- The greatest count wins, then the least day, with null last.
    array_min(
        transform(entries, entry -> struct(-entry.row_count, entry.dt IS NULL, entry.dt AS dt))
    ).dt AS main_dt,
    declared_rows <=> listed_rows AS consistent
FROM manifests
