"""Column expressions: parsing, labels, money and calendar keys."""
