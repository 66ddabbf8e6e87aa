-- Closure rows missing from, or extra to, what the parent edges imply on 2025-08-20.
WITH RECURSIVE v AS (
    SELECT * FROM unit_closure WHERE start_date <= DATE '2025-08-20' AND end_date >= DATE '2025-08-20'
),
p AS (SELECT DISTINCT child_bu_id AS via, parent_bu_id AS nxt FROM v WHERE level = 2),
imp(child_bu_id, parent_bu_id, level) AS (
    SELECT DISTINCT child_bu_id, child_bu_id, 1 FROM v
    UNION
    SELECT imp.child_bu_id, p.nxt, imp.level + 1 FROM imp JOIN p ON p.via = imp.parent_bu_id WHERE imp.level < 20
),
st AS (SELECT DISTINCT child_bu_id, parent_bu_id, level FROM v)
SELECT child_bu_id, parent_bu_id, CAST(level AS INTEGER) AS level, 'missing' AS status
FROM (SELECT * FROM imp EXCEPT SELECT * FROM st)
UNION ALL
SELECT child_bu_id, parent_bu_id, CAST(level AS INTEGER), 'extra' FROM (SELECT * FROM st EXCEPT SELECT * FROM imp)
