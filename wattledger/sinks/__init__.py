"""Idempotent writers for keyed tables, exports, quarantine lists and model inputs."""
