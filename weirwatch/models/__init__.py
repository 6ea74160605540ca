"""Statistical models fitted to the readings: thresholds, calibration, forecasts and anomalies."""
