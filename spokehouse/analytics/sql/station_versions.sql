SELECT * EXCLUDE (last_seen) FROM $versioned_stations
