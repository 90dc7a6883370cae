"""Reusable DataFrame operators: size-checked lookups and sliced ordered scans."""
