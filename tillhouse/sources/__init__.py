"""Readers for archived feeds, landing folders of CSV and JSON files, and message logs."""
