"""Readers and writers: input tables, exports, output folders, models and run logs."""
