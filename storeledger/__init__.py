"""storeledger: retail back-office analytics as Spark DataFrame jobs.

Revenue and VAT reporting, billing audits, payment reconciliation, e-waste and
customs classification, purchasing, advertising attribution, logistics
monitoring, sales and traffic analysis, helpdesk queries and bulk table
maintenance, each expressed as a lazy Spark plan over the back-office tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
