"""Column expressions: order-date cleaning, text, nested values, JSON and UDFs."""
