-- catalog_entries: reference SQL (DuckDB) over the input tables registered as views.
WITH body AS (
    SELECT line_no, line, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS _t
    FROM commodity_lines
    WHERE line_no <> (SELECT min(line_no) FROM commodity_lines)
),
entries AS (
    SELECT line_no,
           regexp_replace(split_part(line, '=', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS name,
           CASE WHEN regexp_full_match(regexp_replace(substr(line, instr(line, '=') + 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), '[+-]?[0-9]+')
                THEN TRY_CAST(regexp_replace(substr(line, instr(line, '=') + 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS INTEGER) END AS code
    FROM body
    WHERE _t <> '' AND NOT starts_with(_t, '#') AND contains(line, '=')
)
SELECT line_no, name, code FROM entries
