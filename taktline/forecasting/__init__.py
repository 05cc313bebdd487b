"""Multi-series forecasting with prediction intervals, run history and accuracy evaluation."""
