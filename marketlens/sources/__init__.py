"""Sources and sinks: table folders, landed search responses, CSV, JDBC, fetching."""
