-- Every table with each table that it feeds, directly or not.
WITH RECURSIVE writes AS (
    SELECT regexp_extract_all(lower(query_text), '\b(bronze|silver|gold)\.\w+\.\w+') AS tables
    FROM run_log
    WHERE run_state = 'FINISHED'
        AND regexp_matches(lower(query_text), '^ *(create table|insert into|merge into)')
), links AS (
    SELECT DISTINCT unnest(tables) AS upstream, tables[1] AS downstream FROM writes
), paths AS (
    SELECT upstream, downstream, [upstream, downstream] AS visited
    FROM links WHERE upstream <> downstream
    UNION ALL
    SELECT p.upstream, l.downstream, list_append(visited, l.downstream)
    FROM paths p JOIN links l ON l.upstream = p.downstream
    WHERE NOT list_contains(visited, l.downstream)
)
SELECT upstream, downstream, min(len(visited) - 1)::INTEGER AS hops FROM paths GROUP BY ALL
