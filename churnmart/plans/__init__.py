"""Runnable jobs and reports. Each takes a session and the folder of source tables."""
