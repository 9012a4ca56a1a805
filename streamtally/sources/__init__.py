"""Sources and sinks: tables, text lines, topic records, sequences and result tables."""
