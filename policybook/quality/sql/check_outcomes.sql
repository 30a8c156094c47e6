-- Evaluates a layer. The including statement supplies `cells` (table_name, target, value), with
-- every checked value as text, and `declared` (table_name, check_name, targets, parent).
SELECT table_name, check_name, target,
       CASE check_name
           WHEN 'not_null' THEN (
               SELECT count(*) FROM cells
               WHERE cells.table_name = d.table_name AND cells.target = d.target AND value IS NULL)
           WHEN 'unique' THEN (
               SELECT count(value) FROM (
                   SELECT value FROM cells
                   WHERE cells.table_name = d.table_name AND cells.target = d.target
                   GROUP BY value HAVING count(*) > 1))
           WHEN 'relationships' THEN (
               SELECT count(value) FROM cells
               WHERE cells.table_name = d.table_name AND cells.target = d.target AND NOT EXISTS (
                   SELECT 1 FROM cells AS p
                   WHERE p.table_name = d.parent AND p.target = d.target AND p.value = cells.value))
       END AS failures
FROM (SELECT table_name, check_name, unnest(targets) AS target, parent FROM declared) AS d
