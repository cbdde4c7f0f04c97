"""Column expressions: text normalization and tokenizing, object decoding, JSON payloads, UTC times."""
