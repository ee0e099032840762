"""Readers for the landed tables, message topics and document stores."""
