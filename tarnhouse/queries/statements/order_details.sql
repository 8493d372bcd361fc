SELECT
    o_orderkey,
    lower(substr(o_orderpriority, 3)) AS priority,
    CAST(year(o_orderdate) AS BIGINT) AS y,
    -- floor would turn NaN into 0, and clamp anything beyond BIGINT.
    CASE
        WHEN o_totalprice >= -pow(2, 63) AND o_totalprice < pow(2, 63) THEN floor(o_totalprice)
    END AS whole
FROM IDENTIFIER(:orders)
