"""PII detection and masking using strict patterns, plus a trained model for the spans they miss."""
