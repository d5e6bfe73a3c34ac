"""Models trained on warehouse data: predictions, forecasts, recommendations and outliers.

Per-restaurant, per-courier and per-user estimates stay in distributed tables; only a few
coefficients are collected to the driver.
"""
