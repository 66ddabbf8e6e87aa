-- Every catalog id with the smallest id of its connected family and the family size.
WITH RECURSIVE e AS (
    SELECT from_id AS a, to_id AS b FROM catalog_link UNION SELECT to_id, from_id FROM catalog_link
),
reach(id, r) AS (
    SELECT DISTINCT a, a FROM e
    UNION
    SELECT reach.id, e.b FROM reach JOIN e ON e.a = reach.r
),
comp AS (SELECT id, MIN(r) AS component FROM reach GROUP BY id)
SELECT id, component, COUNT(*) OVER (PARTITION BY component) AS size FROM comp
