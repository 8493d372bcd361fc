-- Rows with a null or unlisted label fall under a null team.
SELECT
    register.owner_team,
    count(*) AS row_count,
    count(DISTINCT feed.id) AS distinct_ids,
    count_if(feed.landed_at >= CAST(:since AS TIMESTAMP_NTZ)) AS recent_rows
FROM IDENTIFIER(:dated_rows) AS feed
LEFT JOIN IDENTIFIER(:label_tree) AS register USING (label)
GROUP BY register.owner_team
