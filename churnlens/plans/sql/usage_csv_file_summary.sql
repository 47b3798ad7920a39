-- Per export file: lines, header lines, empty lines, malformed lines and data lines.
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM usage_csv_lines)
SELECT file_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE line_no = 1) AS BIGINT) AS header_lines,
       CAST(count(*) FILTER (WHERE line_no <> 1 AND t = '') AS BIGINT) AS empty_lines,
       CAST(count(*) FILTER (WHERE line_no <> 1 AND t <> ''
              AND length(regexp_replace(regexp_replace(t, '"[^"]*"', '', 'g'), '[^,]', '', 'g')) + 1 <> 21) AS BIGINT)
         AS malformed_lines,
       CAST(count(*) - count(*) FILTER (WHERE line_no = 1) - count(*) FILTER (WHERE line_no <> 1 AND t = '') AS BIGINT)
         AS data_lines
FROM l GROUP BY file_name
