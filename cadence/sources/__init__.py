"""Readers and writers: tables, landed text drops, model artifacts, keyed tables."""
