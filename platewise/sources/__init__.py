"""Sources and sinks: raw tables, landed files, the lake, JDBC and CSV exports."""
