"""Availability, station lifecycle and geospatial reports."""
