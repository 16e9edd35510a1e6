"""Sources and sinks: the message log, input tables and keyed stored tables."""
