"""End-to-end plans composed from operators (feature frame, forecasts,
backtests, training splits)."""
