"""Column expressions for JSON and binary codecs and time-zone-independent dates."""
