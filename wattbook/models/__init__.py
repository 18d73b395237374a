"""Fitted models: day-ahead forecasts, typical load shapes and the trend of the renewable share."""
