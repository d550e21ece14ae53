"""KPIs and reports, defined as DataFrame query plans over the shop's tables."""
