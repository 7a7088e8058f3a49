"""Reusable DataFrame operators: keyed scans, sequential ids, snapshot publishing, chain relabelling."""
