"""Structured Streaming maintenance of the turnover and balance marts."""
