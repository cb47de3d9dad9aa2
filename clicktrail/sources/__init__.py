"""Readers and writers: stored tables, landed JSON Lines and CSV round trips."""
