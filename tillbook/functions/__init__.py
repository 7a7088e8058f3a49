"""Column expressions: exact money arithmetic and the shop's business rules."""
