-- One row per version, newest first, with rows added, removed and standing afterwards.
WITH counts AS (
  SELECT version, count(*) FILTER (WHERE change = 'add') AS a, count(*) FILTER (WHERE change = 'remove') AS r
  FROM usage_changes GROUP BY version)
SELECT CAST(v.version AS BIGINT) AS version, v.operation, v.committed_at, v.committed_by, v.parameters,
       CAST(coalesce(c.a, 0) AS BIGINT) AS rows_added, CAST(coalesce(c.r, 0) AS BIGINT) AS rows_removed,
       CAST((SELECT coalesce(sum(p.a - p.r), 0) FROM counts p WHERE p.version <= v.version) AS BIGINT) AS rows_after
FROM usage_versions v LEFT JOIN counts c ON c.version = v.version
ORDER BY v.version DESC
