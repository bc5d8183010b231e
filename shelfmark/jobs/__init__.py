"""Idempotent jobs that read from paths and write tables or reports."""
