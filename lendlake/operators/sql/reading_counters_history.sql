WITH RECURSIVE ev AS (
  SELECT device, seq, ts, kind, path, extension, row_number() OVER (PARTITION BY device ORDER BY seq) AS rn
  FROM (SELECT DISTINCT ON (device, seq) * FROM reading_events ORDER BY device, seq)),
fold AS (
  SELECT device, CAST(0 AS BIGINT) AS rn, CAST(0 AS BIGINT) AS uploaded, CAST(0 AS BIGINT) AS pending,
         CAST(0 AS BIGINT) AS read, CAST([] AS VARCHAR[]) AS paths
  FROM (SELECT DISTINCT device FROM ev)
  UNION ALL
  SELECT f.device, e.rn,
    CASE WHEN e.kind = 'reset' THEN 0
         WHEN e.kind = 'upload' AND lower(e.extension) = 'pdf' THEN f.uploaded + 1 ELSE f.uploaded END,
    CASE WHEN e.kind = 'reset' THEN 0
         WHEN e.kind = 'upload' AND lower(e.extension) = 'pdf' THEN f.pending + 1
         WHEN e.kind = 'read' AND e.path IS NOT NULL AND NOT list_contains(f.paths, e.path) THEN greatest(f.pending - 1, 0)
         ELSE f.pending END,
    CASE WHEN e.kind = 'reset' THEN 0
         WHEN e.kind = 'read' AND e.path IS NOT NULL AND NOT list_contains(f.paths, e.path) THEN f.read + 1
         ELSE f.read END,
    CASE WHEN e.kind = 'reset' THEN CAST([] AS VARCHAR[])
         WHEN e.kind = 'read' AND e.path IS NOT NULL AND NOT list_contains(f.paths, e.path) THEN list_append(f.paths, e.path)
         ELSE f.paths END
  FROM fold f JOIN ev e ON e.device = f.device AND e.rn = f.rn + 1)
SELECT f.device, e.seq, e.ts, e.kind, f.uploaded, f.pending, f.read
FROM fold f JOIN ev e ON e.device = f.device AND e.rn = f.rn
