"""Sources and sinks: input tables, topics, keyed tables, text directories, CSV and JDBC."""
