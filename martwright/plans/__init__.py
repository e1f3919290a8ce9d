"""Storing and publishing reports, shared work folders and the runnable jobs."""
