"""Structured Streaming jobs: change logs, landed lines, request logs and payloads as streams."""
