-- Where the rows lie after two refreshes, a backfill, a delete and a held-back ranking.
WITH segment_orders AS (
    SELECT * FROM src_orders JOIN (SELECT custkey, mktsegment FROM src_customer) USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
), unshipped AS (
    SELECT count(*) AS lines,
        count(*) FILTER (orderdate < DATE '1995-01-01') AS lines_left,
        least(10, count(DISTINCT orderkey)) AS ranked,
        least(10, count(DISTINCT orderkey) FILTER (orderdate < DATE '1995-01-01')) AS held_back
    FROM src_lineitem JOIN segment_orders USING (orderkey)
    WHERE shipdate > DATE '1995-03-15'
)
SELECT 'bronze.customer' AS tbl, count(*) AS current_rows, 0 AS historical_rows,
    count(*) AS unused_rows
FROM src_customer
UNION ALL SELECT 'bronze.orders', count(*), 0, count(*) FROM src_orders
UNION ALL SELECT 'bronze.lineitem', count(*), 0, count(*) FROM src_lineitem
UNION ALL SELECT 'silver.building_orders', count(*), count(*), count(*) FROM segment_orders
UNION ALL
SELECT 'silver.order_lines', lines_left, if(lines_left < lines, lines, 0), lines FROM unshipped
UNION ALL SELECT 'gold.q3_shipping_priority', ranked, 0, ranked + held_back FROM unshipped
