"""Sources and sinks: export files, workbooks, catalog tables and JDBC."""
