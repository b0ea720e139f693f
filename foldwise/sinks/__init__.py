"""Writers for text exports, reports and restart-safe tables."""
