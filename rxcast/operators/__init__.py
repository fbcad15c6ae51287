"""DataFrame -> DataFrame operators: cleaning, marts, reports and forecasting."""
