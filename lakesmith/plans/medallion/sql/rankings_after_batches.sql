-- The ranking rebuilt in full after each batch of order changes.
WITH priced_lines AS (
    SELECT *, CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4)) AS amount
    FROM src_lineitem
), events AS (
    SELECT 0 AS arrived_in, NULL AS changed_at, NULL AS change_id, 'I' AS op,
        orderkey, custkey, orderdate, shippriority
    FROM src_orders
    UNION ALL
    SELECT 1 + (arrived_at >= TIMESTAMPTZ '1996-02-01 00:00:00+00')::INTEGER
            + (arrived_at >= TIMESTAMPTZ '1996-03-01 00:00:00+00')::INTEGER,
        changed_at, change_id, op, orderkey, custkey, orderdate, shippriority
    FROM order_changes
), states AS (
    SELECT * FROM (SELECT *, unnest(range(arrived_in, 4))::INTEGER AS batch_no FROM events)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY batch_no, orderkey ORDER BY changed_at DESC NULLS LAST, change_id DESC)
)
SELECT batch_no, orderkey, sum(amount)::DOUBLE AS revenue, orderdate, shippriority
FROM states JOIN src_customer USING (custkey) JOIN priced_lines USING (orderkey)
WHERE op <> 'D' AND mktsegment = 'BUILDING'
    AND orderdate < DATE '1995-03-15' AND shipdate > DATE '1995-03-15'
GROUP BY batch_no, orderkey, orderdate, shippriority
QUALIFY 10 >= row_number() OVER (
    PARTITION BY batch_no ORDER BY sum(amount) DESC NULLS LAST, orderdate, orderkey)
