"""Sources and sinks: files, object stores, keyed stores and message logs."""
