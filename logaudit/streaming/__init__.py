"""The audit as a file stream that archives consumed objects."""
