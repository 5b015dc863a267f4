"""Readers of raw captures and project tables, and writers of partitioned reports."""
