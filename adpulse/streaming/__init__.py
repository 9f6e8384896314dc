"""Structured Streaming jobs: per-batch counts, running totals, event-time
windows and the ad-click pipeline with its blacklist feedback loop."""
