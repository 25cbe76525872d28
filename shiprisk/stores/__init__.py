"""Persistent tables that are updated across runs. Updates are idempotent and safe to interrupt."""
