-- The head of the ownership chain of every counterpart that has a known owner.
WITH RECURSIVE owners AS (
    SELECT cpty_id, parent_id FROM counterparts WHERE parent_id IN (SELECT cpty_id FROM counterparts)
), ancestors AS (
    SELECT cpty_id, parent_id AS ancestor FROM owners
    UNION
    SELECT ancestors.cpty_id, parent_id FROM ancestors JOIN owners ON owners.cpty_id = ancestor
)
SELECT cpty_id, min(ancestor) AS head
FROM ancestors
WHERE ancestor NOT IN (SELECT cpty_id FROM owners)
    OR ancestor IN (SELECT cpty_id FROM ancestors WHERE cpty_id = ancestor)
GROUP BY cpty_id
