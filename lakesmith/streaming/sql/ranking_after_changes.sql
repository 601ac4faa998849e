-- The ranking of the orders as all their changes leave them.
WITH events AS (
    SELECT NULL AS changed_at, NULL AS change_id, 'I' AS op,
        orderkey, custkey, orderdate, shippriority
    FROM src_orders
    UNION ALL
    SELECT changed_at, change_id, op, orderkey, custkey, orderdate, shippriority FROM order_changes
), states AS (
    SELECT * FROM events
    QUALIFY 1 = row_number() OVER (
        PARTITION BY orderkey ORDER BY changed_at DESC NULLS LAST, change_id DESC)
), revenues AS (
    SELECT orderkey, orderdate, shippriority,
        sum(CAST(round(extendedprice * (1 - discount), 4) AS DECIMAL(28, 4))) AS amount
    FROM states JOIN src_customer USING (custkey) JOIN src_lineitem USING (orderkey)
    WHERE op <> 'D' AND mktsegment = 'BUILDING'
        AND orderdate < DATE '1995-03-15' AND shipdate > DATE '1995-03-15'
    GROUP BY ALL
)
SELECT orderkey, amount::DOUBLE AS revenue, orderdate, shippriority
FROM revenues
ORDER BY amount DESC NULLS LAST, orderdate, orderkey
LIMIT 10
