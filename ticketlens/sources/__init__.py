"""Readers and writers: ticket tables, raw CSV exports, staging, JDBC."""
