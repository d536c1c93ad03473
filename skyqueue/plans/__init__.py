"""Restartable jobs that read and write the tables of a store."""
