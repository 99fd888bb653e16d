"""Readers and writers: tables by name, landed CSV lines, JSON payloads, snapshots."""
