"""Multi-step entry points that write layer tables and dashboard extracts."""
