"""Batch jobs that modify a workspace. Each is safe to rerun or restart after an interruption."""
