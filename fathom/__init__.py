"""fathom: warehouse analytics jobs for a SaaS company, written as Spark DataFrame plans.

The package turns the raw tables that loaders land (CRM account copies, subscription and
charge versions, invoices and payments, opportunities and their field history, marketing
touches, tracker events, usage pings, support audits and namespace history) into the
reporting tables a data team maintains: recurring revenue and retention, receivables,
pipeline and attribution, clickstream sessions, product telemetry, history tables,
hierarchies, privacy transforms and data-quality checks.

Layout:

- ``sources``   readers with explicit schemas and file sinks
- ``functions`` column expressions (ids, times, URLs, versions)
- ``operators`` reusable DataFrame operators (history, graph walks, band joins, ranks)
- ``plans``     the reporting jobs, one module per business area
- ``streaming`` Structured Streaming twins of the incremental jobs
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
