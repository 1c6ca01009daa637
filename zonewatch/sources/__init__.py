"""Landing tables, fragment parsers, attribute readers and sinks."""
