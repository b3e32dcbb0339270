"""Continuous landing of return archives with Structured Streaming."""
