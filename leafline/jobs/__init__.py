"""Batch jobs that write to the zones: promotion, maintenance, rebuilds and the record registry."""
