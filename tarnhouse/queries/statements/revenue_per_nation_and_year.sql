-- Lines are summed before each join, so a huge order or customer reaches it as a single row.
WITH per_order AS (
    SELECT
        l_orderkey,
        count(*) AS line_count,
        -- NaN compares above infinity, so this keeps just the finite numbers.
        sum(l_extendedprice * (1 - l_discount)) FILTER (
            WHERE abs(l_extendedprice) < double('infinity') AND abs(l_discount) < double('infinity')
        ) AS revenue
    FROM IDENTIFIER(:lineitem)
    GROUP BY l_orderkey
),

per_customer AS (
    SELECT
        o_custkey,
        year(o_orderdate) AS order_year,
        sum(line_count) AS line_count,
        sum(revenue) AS revenue
    FROM per_order
    JOIN IDENTIFIER(:orders) ON l_orderkey = o_orderkey
    GROUP BY o_custkey, order_year
)

SELECT order_year, n_name, sum(line_count) AS line_count, sum(revenue) AS revenue
FROM per_customer
JOIN IDENTIFIER(:customer) ON o_custkey = c_custkey
JOIN IDENTIFIER(:nation) ON c_nationkey = n_nationkey
GROUP BY order_year, n_name
