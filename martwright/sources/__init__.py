"""Typed scans of the raw tables and the check of their stored schemas."""
