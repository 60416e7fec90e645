"""Structured Streaming jobs over the ad-click stream."""
