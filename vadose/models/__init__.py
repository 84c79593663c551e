"""Statistical models fitted to the sensor and satellite series."""
