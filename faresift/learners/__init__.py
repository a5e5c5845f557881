"""Distributed learners and the models they produce."""
