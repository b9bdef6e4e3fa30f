"""DataFrame -> DataFrame operators of the forecasting method."""
