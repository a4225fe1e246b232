"""Portfolio dividend analytics: received and forecast income, yield on cost, and returns."""
