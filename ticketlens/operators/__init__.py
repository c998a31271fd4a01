"""Analyses of the ticket table, one module per report section."""
