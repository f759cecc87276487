"""Sources and sinks: declared feed schemas, landed files, stored tables, the REST API."""
