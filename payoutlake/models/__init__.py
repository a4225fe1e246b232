"""Models built on payment histories: risk scoring, forecasting, peer grouping and imputation."""
