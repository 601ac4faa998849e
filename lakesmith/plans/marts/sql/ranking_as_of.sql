-- The ranking with the orders as they stood at the start of 15 February 1996.
WITH events AS (
    SELECT *, 'I' AS op FROM src_orders
    UNION ALL BY NAME
    SELECT * FROM order_changes WHERE changed_at <= TIMESTAMPTZ '1996-02-15 00:00:00+00'
), states AS (
    SELECT * FROM events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY orderkey ORDER BY changed_at DESC NULLS LAST, change_id DESC)
), ranking AS (
    SELECT orderkey, orderdate, shippriority,
        sum(CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4))) AS revenue
    FROM states JOIN src_customer USING (custkey) JOIN src_lineitem USING (orderkey)
    WHERE op <> 'D' AND mktsegment = 'BUILDING'
        AND orderdate < DATE '1995-03-15' AND shipdate > DATE '1995-03-15'
    GROUP BY ALL ORDER BY revenue DESC NULLS LAST, orderdate, orderkey LIMIT 10
)
SELECT orderkey, revenue::DOUBLE AS revenue, orderdate, shippriority FROM ranking
