SELECT * FROM $versioned_stations
