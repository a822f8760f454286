"""Point-in-time model features, computed from the data available at application time."""
