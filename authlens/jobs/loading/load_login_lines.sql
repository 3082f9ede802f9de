SELECT * EXCLUDE (line_id) FROM ($parsed_lines)
