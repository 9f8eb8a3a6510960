SELECT DISTINCT feed, record_id, fetched_at, column_name, name FROM $record_codes WHERE code IS NULL
