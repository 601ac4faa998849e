-- The Silver orders as stored, after a column is added and filled, and around a rename.
WITH totals AS (
    SELECT count(*) AS rows_cnt, count(orderpriority) AS filled
    FROM src_orders JOIN src_customer USING (custkey)
    WHERE mktsegment = 'BUILDING' AND orderdate < DATE '1995-03-15'
)
SELECT step_no,
    'orderkey,custkey,mktsegment,orderdate,' || if(step_no = 4, 'ship_priority', 'shippriority')
        || if(step_no > 1, ',orderpriority', '') AS column_names,
    if(step_no < 3, 1, 2)::BIGINT AS snapshots,
    if(step_no < 3, 'append', 'append,overwrite') AS operations,
    rows_cnt,
    CASE WHEN step_no = 3 THEN rows_cnt END AS merged_rows,
    CASE WHEN step_no = 2 THEN 0 WHEN step_no > 2 THEN filled END AS filled_rows,
    step_no <> 4 AS old_name_resolves
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS step_no FROM totals)
