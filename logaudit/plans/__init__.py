"""The audit jobs end to end, and the named queries over a folder of tables."""
