"""Models trained on historical data: station clustering, daily availability forecasts and stockout risk."""
