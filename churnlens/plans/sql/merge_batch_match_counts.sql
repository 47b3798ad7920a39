-- Per correction batch: source rows, distinct rows, matched keys, unmatched rows, matched target rows, conflicts.
WITH d AS (SELECT DISTINCT * FROM usage_updates),
tk AS (SELECT area_code, phone_number, count(*) AS n FROM phone_usage GROUP BY area_code, phone_number),
pk AS (SELECT batch_id, area_code, phone_number, count(*) AS r FROM d
       WHERE area_code IS NOT NULL AND phone_number IS NOT NULL GROUP BY batch_id, area_code, phone_number),
m AS (SELECT pk.batch_id, count(*) AS matched_keys, sum(tk.n) AS matched_target_rows,
             count(*) FILTER (WHERE r > 1) AS conflicts
      FROM pk JOIN tk ON pk.area_code = tk.area_code AND pk.phone_number = tk.phone_number GROUP BY pk.batch_id),
um AS (SELECT d.batch_id, count(*) AS unmatched_rows FROM d
       LEFT JOIN tk ON d.area_code = tk.area_code AND d.phone_number = tk.phone_number
       WHERE tk.n IS NULL GROUP BY d.batch_id),
dr AS (SELECT batch_id, count(*) AS distinct_rows FROM d GROUP BY batch_id),
sr AS (SELECT batch_id, count(*) AS source_rows FROM usage_updates GROUP BY batch_id)
SELECT sr.batch_id, CAST(sr.source_rows AS BIGINT) AS source_rows,
       CAST(coalesce(dr.distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(m.matched_keys, 0) AS BIGINT) AS matched_keys,
       CAST(coalesce(um.unmatched_rows, 0) AS BIGINT) AS unmatched_rows,
       CAST(coalesce(m.matched_target_rows, 0) AS BIGINT) AS matched_target_rows,
       CAST(coalesce(m.conflicts, 0) AS BIGINT) AS conflicts
FROM sr LEFT JOIN dr USING (batch_id) LEFT JOIN m USING (batch_id) LEFT JOIN um USING (batch_id)
