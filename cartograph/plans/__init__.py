"""End-to-end jobs built from the operators: lookup, enrichment, reports and daily tables."""
