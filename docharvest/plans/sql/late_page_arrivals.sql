SELECT DISTINCT page_id, captured_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(captured_at)) / 3600000000.0::DOUBLE AS delay_hours
FROM portal_pages
WHERE epoch_us(arrived_at) - epoch_us(captured_at) > 24 * 3600000000
