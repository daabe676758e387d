"""Half-hourly aggregation, forecasting and monitoring of ATM switch logs on Spark."""
