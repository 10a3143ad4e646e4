SELECT line_no, regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS adm4
FROM code_lines
WHERE NOT starts_with(line, '#') AND length(line) - length(replace(line, '.', '')) = 3
