WITH $csv
SELECT record_no, source_name, reason, field_name, record_text FROM csv_rejected
