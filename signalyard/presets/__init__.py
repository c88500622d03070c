"""Built-in rule sets, defined as plain data. Every operator also accepts custom rule sets."""
