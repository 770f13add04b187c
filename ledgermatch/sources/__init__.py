"""Feed schemas, readers and writers."""
