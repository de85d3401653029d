"""Structured Streaming jobs: processor responses as they land, and claim readiness as decisions arrive."""
