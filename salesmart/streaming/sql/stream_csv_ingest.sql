WITH $csv
SELECT r.source_name, count(a.record_no) AS accepted, count(j.record_no) AS rejected,
    count(*) - accepted - rejected AS skipped
FROM csv_records r
LEFT JOIN csv_accepted a USING (record_no)
LEFT JOIN csv_rejected j USING (record_no)
GROUP BY r.source_name
