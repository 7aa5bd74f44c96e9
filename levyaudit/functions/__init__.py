"""Column expressions shared by the reports: exact money, ratios and tax due."""
