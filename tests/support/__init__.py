"""Helpers that build small inputs and compare results."""
