"""Reusable DataFrame -> DataFrame operators; columns, keys and bounds are arguments."""
