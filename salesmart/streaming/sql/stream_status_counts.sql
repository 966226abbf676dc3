SELECT changed_at::DATE AS change_date, status,
    count(*) FILTER (published_at <= changed_at + INTERVAL 24 HOUR) AS on_time,
    count(*) FILTER (published_at > changed_at + INTERVAL 24 HOUR) AS late,
    floor(max(epoch_us(published_at) - epoch_us(changed_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT * FROM status_changes)
WHERE order_id IS NOT NULL AND status IS NOT NULL AND changed_at IS NOT NULL
GROUP BY ALL
