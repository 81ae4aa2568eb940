"""Structured Streaming jobs that keep the folded tables current from landed logs."""
