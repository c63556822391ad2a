"""PII detection and redaction with DataFrame functions: regexes find candidate spans, boosted trees classify them."""
