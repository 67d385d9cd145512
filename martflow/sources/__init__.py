"""Readers for the raw inputs: tables, topics replayed as streams, envelopes."""
