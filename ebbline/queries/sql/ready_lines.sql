SELECT * FROM prepared_lines
