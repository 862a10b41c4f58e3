SELECT line_id, file_name, outcome AS reason, line_text
FROM invoice_line_outcomes WHERE outcome NOT IN ('accepted', 'skipped')
