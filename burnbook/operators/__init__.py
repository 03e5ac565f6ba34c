"""Reusable DataFrame operators: rule matching, windows, reshapes, audits and splits."""
