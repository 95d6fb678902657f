"""Models fitted to the cleaned data: attrition, segments, net pay, anomalies and forecasts."""
