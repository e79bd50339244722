"""Ready-made contracts and rule lists: orders, invoice lines, line items and events."""
