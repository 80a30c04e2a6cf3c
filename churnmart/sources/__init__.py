"""Sources and sinks: named source tables, header resolution, workbooks, JDBC and the warehouse."""
