"""PII detection: generate candidate spans, score them with boosted trees, and redact using calibrated thresholds."""
