"""Data quality audits for the feed: malformed, dropped, restated, missing and anomalous records."""
