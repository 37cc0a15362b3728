"""Readers and decoders for landed documents, messages and feeds."""
