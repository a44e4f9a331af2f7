"""Readers for the transactions topic, the CSV export and the alert store."""
