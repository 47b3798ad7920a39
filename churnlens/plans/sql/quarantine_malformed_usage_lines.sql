-- Data lines that do not carry exactly 21 fields.
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\r$', '') AS t FROM usage_csv_lines),
c AS (SELECT *, CAST(length(regexp_replace(regexp_replace(t, '"[^"]*"', '', 'g'), '[^,]', '', 'g')) + 1 AS INTEGER) AS fields
      FROM l WHERE line_no <> 1 AND t <> '')
SELECT file_name, line_no, fields, line FROM c WHERE fields <> 21
