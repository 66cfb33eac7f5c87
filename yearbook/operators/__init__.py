"""Generic DataFrame operators that work on any compatible schema. Key columns are passed in by name."""
