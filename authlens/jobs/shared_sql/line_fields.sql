-- Every log line with its four fields, which are null if the line is malformed.
SELECT line_id, line,
       CASE WHEN regexp_full_match(f[1], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND f[1] NOT LIKE '0000%'
            THEN try_cast(f[1] AS TIMESTAMP) END AS event_time,
       f[2] AS username, lower(f[3]) AS ip_address, lower(f[4]) AS status
FROM (SELECT *, string_split(substr(line, 12), ' | ') AS parts,
             CASE WHEN starts_with(line, 'Inserted → ') AND len(parts) = 4 THEN parts END AS f
      FROM login_lines)
