"""Input readers with explicit schemas, and writers for tables, JSON files and predictions."""
