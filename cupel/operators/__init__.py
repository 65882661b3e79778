"""Domain-agnostic operators for rules, deduplication, SCD history and file layout."""
