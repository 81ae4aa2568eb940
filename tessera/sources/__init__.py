"""Readers of landed tables and raw payloads."""
