SELECT file_path, line_no, line_text FROM log_lines WHERE starts_with(file_path, 'stdout/') AND line_text <> ''
