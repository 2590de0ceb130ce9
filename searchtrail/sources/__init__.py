"""Readers for sessions, exports and the hit feed, plus the catalog tables that store results."""
