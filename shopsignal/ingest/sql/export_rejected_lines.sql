SELECT file_name, line_no, reason, line_text FROM ({{parsed_export}}) WHERE reason IS NOT NULL
