$parsed_lines
