SELECT coalesce(max(_ingested_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM $silver_full_refresh
