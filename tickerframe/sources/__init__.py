"""Data sources and sinks: landing tables, warehouse tables and CSV directories."""
