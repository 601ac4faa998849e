-- Bronze customer, apart from the time of the load.
SELECT *, 'tpch.sf1' AS _source FROM src_customer
