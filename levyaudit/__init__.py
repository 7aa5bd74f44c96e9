"""levyaudit: a PySpark engine for auditing sales and use tax.

From invoices, invoice lines, dated statutory rates, exemption certificates and
filed returns it recomputes the tax due on every line, finds under- and
over-collection and unsupported exemptions, tracks economic-nexus crossings,
reconciles tax collected with tax remitted and builds BI-ready datasets.

Every report is a function from DataFrames to a lazy DataFrame; nothing is
collected to the driver by library code.
"""

__version__ = "0.1.0"
