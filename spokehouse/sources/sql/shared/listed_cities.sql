-- The newest city snapshot without its placeholders.
SELECT * FROM $newest_cities WHERE NOT regexp_full_match(id, '0+')
