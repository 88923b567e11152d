"""Command-line interface for scheduled jobs and ad hoc reports."""
