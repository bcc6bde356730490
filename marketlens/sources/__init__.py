"""Sources and sinks: table readers, file readers, versioned stores and ledgers."""
