"""Streaming versions of the corrections and checks. Results are independent of arrival order."""
