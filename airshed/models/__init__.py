"""Models trained on the readings: forecasting, imputation, site classification and fault detection."""
