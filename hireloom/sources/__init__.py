"""Data sources and sinks: tables, job board feeds, register files and exports."""
