"""Structured Streaming jobs over an inbox folder."""

__all__ = []
