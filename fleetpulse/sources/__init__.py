"""Decoders for the raw inputs and readers for tables and topics."""
