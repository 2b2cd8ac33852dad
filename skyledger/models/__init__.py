"""Models trained on historical data: city normals, climate clustering, imputation and short-term forecasts."""
