"""Sources and sinks: declared schemas, table readers, warehouse loads, CSV export, JDBC load and work folders."""
