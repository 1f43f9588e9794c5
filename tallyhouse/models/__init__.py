"""Models trained on warehouse data: account categorization, forecasting and clustering."""
