"""Models for ridership forecasting, station clustering and travel-time regression."""
