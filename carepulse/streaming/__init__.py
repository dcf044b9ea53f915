"""Loading admissions as files land: batch by batch, or as Structured Streams."""
