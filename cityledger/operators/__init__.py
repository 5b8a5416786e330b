"""Reusable, skew-tolerant DataFrame operators. None assumes that a key, group or spatial cell has few rows."""
