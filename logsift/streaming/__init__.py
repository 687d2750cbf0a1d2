"""Structured Streaming jobs over log files as they land: counts, error
rates, distinct users, sessions, alerts, user activity and curation."""
