-- Landed lines that are not well-formed records, with the reason.
WITH {parsed_lines}
SELECT file_name, line_no, line, bad_reason AS reason FROM p WHERE kind = 'rejected'
