"""Idempotent, resumable batch jobs that keep stored tables up to date."""
