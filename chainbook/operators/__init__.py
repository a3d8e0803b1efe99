"""Reusable DataFrame operators over the transfer logs."""
